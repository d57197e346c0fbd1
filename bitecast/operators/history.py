"""Site features at every collection cycle of a stretch of history, in one job."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.config import SETTINGS, as_utc
from bitecast.functions.calendar import hours_since_reset
from bitecast.operators.moments import features_at_cycles

CYCLE_KEYS = ["cycle_at", "species", "window_key", "waterbody"]


def cycle_features(catches: DataFrame, master: DataFrame, start, end, top_bait: bool = False) -> DataFrame:
    """Features of every site with records, at each cycle from ``start`` to ``end``, both included.

    The rows of a cycle equal the site features with that cycle as the time of evaluation.
    The name of the top bait is left out unless asked for.
    """
    start, end = as_utc(start), as_utc(end)
    seen = F.col("first_seen")
    widest = _dt.timedelta(hours=max(SETTINGS.windows.values()))
    recent = catches.filter((seen >= F.lit(start - widest)) & (seen <= F.lit(end)))
    micros = _dt.timedelta(microseconds=1)
    first, last = ((t - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // micros for t in (start, end))
    step = _dt.timedelta(minutes=SETTINGS.cycle_minutes) // micros
    sites = features_at_cycles(recent, master, first, last, step, "cycle_at")
    sites = sites.select(*CYCLE_KEYS, *[c for c in sites.columns if c not in CYCLE_KEYS])
    return (sites if top_bait else sites.drop("top_bait")).withColumn("hours_since_reset", hours_since_reset(F.col("cycle_at")))
