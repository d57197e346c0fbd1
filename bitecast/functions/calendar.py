"""Game-week calendar as column expressions.

The weekly boards reset every Monday 04:00 at UTC+9, i.e. Sunday 19:00 UTC.
Rolling windows ignore the reset; it only feeds ``hours_since_reset``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bitecast.config import SETTINGS, UTC, as_utc

_WEEK_US = 7 * 86400 * 1_000_000
_ANCHOR_US = SETTINGS.week_anchor_epoch_s * 1_000_000


def week_start(ts: Column) -> Column:
    """Latest weekly reset at or before ``ts``."""
    us = F.unix_micros(ts)
    start_us = F.lit(_ANCHOR_US) + F.floor((us - F.lit(_ANCHOR_US)) / F.lit(_WEEK_US)) * F.lit(_WEEK_US)
    return F.timestamp_micros(start_us.cast("long"))


def hours_since_reset(ts: Column) -> Column:
    """Hours from the latest weekly reset to ``ts``, half-even to one place (0.0 to 168.0)."""
    delta_us = F.unix_micros(ts) - F.unix_micros(week_start(ts))
    return F.rint(delta_us / F.lit(360_000_000.0)) / F.lit(10.0)


def week_start_value(as_of) -> _dt.datetime:
    """Driver-side week start for a literal ``as_of`` (used to build filters)."""
    t = as_utc(as_of)
    us = int((t - _dt.datetime(1970, 1, 1, tzinfo=UTC)) / _dt.timedelta(microseconds=1))
    start = _ANCHOR_US + ((us - _ANCHOR_US) // _WEEK_US) * _WEEK_US
    return _dt.datetime(1970, 1, 1, tzinfo=UTC) + _dt.timedelta(microseconds=start)


def hours_since_reset_value(as_of) -> float:
    """Driver-side ``hours_since_reset`` for a literal ``as_of``."""
    t = as_utc(as_of)
    return round((t - week_start_value(t)).total_seconds() / 3600, 1)
