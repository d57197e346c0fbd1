"""Fixed settings of the activity model.

These values define what the numbers mean (window lengths, the sample gate,
the debounce gap, retention and the weekly reset), so they live in one place.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

UTC = _dt.timezone.utc


@dataclass(frozen=True)
class Settings:
    # Rolling windows over observation time, in hours, keyed by window name.
    windows: dict = field(default_factory=lambda: {"6h": 6, "today": 24})
    # Window used when a requested key is unknown.
    default_window: str = "today"
    # Fewer records than this at a site means "inactive", score 0.
    min_sample: int = 5
    # A report at most this many minutes after the previous one on its key replaces it.
    debounce_minutes: int = 15
    # Catches strictly older than this many days are archived and pruned.
    retention_days: int = 7
    # Collection cycle length in minutes.
    cycle_minutes: int = 15
    # The weekly boards reset on Monday 04:00 at UTC+9, which is Sunday 19:00 UTC.
    # 1970-01-04 was a Sunday, so the anchor is that day at 19:00 UTC.
    week_anchor_epoch_s: int = 3 * 86400 + 19 * 3600
    # Display offset for Korean time (UTC+9, no daylight saving).
    display_offset_hours: int = 9
    # Account whose reports are tagged "admin" and left out of rankings.
    admin_username: str = "admin"
    # Ordered activity states, class index 0..3.
    states: tuple = ("inactive", "explore", "active", "strong")
    # Former names of state 1 ("explore") in stored reports.
    explore_aliases: tuple = ("unknown", "possible")
    # Board categories and regions in visit order.
    categories: tuple = ("records", "ultralight", "telestick")
    regions: tuple = ("GL", "RU", "DE", "US", "FR", "CN", "PL", "KR", "JP", "EN")
    # Source tag of collected catches.
    catch_source: str = "weekly_record"


SETTINGS = Settings()

# The usual evaluation time of the shipped history.
DEFAULT_AS_OF = _dt.datetime(2026, 6, 13, 0, 0, tzinfo=UTC)
# Start of the shipped collection history.
DEFAULT_HISTORY_START = _dt.datetime(2026, 6, 1, 0, 0, tzinfo=UTC)


def as_utc(ts) -> _dt.datetime:
    """Accept a datetime or ISO text and return an aware UTC datetime."""
    if ts is None:
        return DEFAULT_AS_OF
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


def normalize_window(key) -> str:
    """Unknown window keys mean the default window."""
    return key if key in SETTINGS.windows else SETTINGS.default_window
