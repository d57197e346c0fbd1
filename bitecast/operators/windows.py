"""Rolling observation windows and weight tiers.

Windows are over ``first_seen`` (when the collector first saw a record), not
the in-game catch date: the turnover of the weekly boards is the signal.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitecast.config import SETTINGS, as_utc, normalize_window


def window_keys(windows=None) -> list[str]:
    """Requested window keys, unknown ones mapped to the default, without repeats."""
    keys = list(SETTINGS.windows) if windows is None else [normalize_window(w) for w in windows]
    return list(dict.fromkeys(keys))


def window_start(as_of, key: str) -> _dt.datetime:
    return as_utc(as_of) - _dt.timedelta(hours=SETTINGS.windows[key])


def distinct_catches(catches: DataFrame) -> DataFrame:
    """One row per catch id.

    Rows that share an id are exact copies (re-appended after a crash), so a
    hash-based ``distinct`` over the selected columns removes them without the
    sort that ``dropDuplicates(["id"])`` needs.
    """
    return catches.distinct()


def rolling_window(catches: DataFrame, as_of=None, windows=None, more: tuple = ()) -> DataFrame:
    """One row per (catch id, window_key) for every window that holds the catch.

    A window ``k`` keeps ``first_seen`` in ``[as_of - hours(k), as_of]``.  The
    scan is filtered to the widest window first, so the predicate reaches the
    Parquet reader; copies of an id are dropped after that filter.  ``more`` names
    further columns to keep.
    """
    as_of = as_utc(as_of)
    keys = window_keys(windows)
    widest = min(window_start(as_of, k) for k in keys)
    seen = F.col("first_seen")
    recent = catches.filter((seen >= F.lit(widest)) & (seen <= F.lit(as_of)))
    recent = distinct_catches(recent.select("id", "species", "waterbody", "weight_g", "bait", "first_seen", *more))
    tags = F.array(*[F.when(seen >= F.lit(window_start(as_of, k)), F.lit(k)) for k in keys])
    return (
        recent.withColumn("window_key", F.explode(F.filter(tags, lambda k: k.isNotNull())))
        .select("id", "window_key", "species", "waterbody", "weight_g", "bait", "first_seen", *more)
    )


def graded_master(master: DataFrame) -> DataFrame:
    """Species that can be graded: a trophy threshold is required."""
    return master.filter(F.col("trophy_g").isNotNull()).select("species", "trophy_g", "rare_trophy_g")


def tier_of(weight: Column, trophy_g: Column, rare_g: Column) -> Column:
    """'rare' when a rare threshold exists and is reached, else 'trophy' or 'normal'."""
    return (
        F.when(rare_g.isNotNull() & (weight >= rare_g), F.lit("rare"))
        .when(weight >= trophy_g, F.lit("trophy"))
        .otherwise(F.lit("normal"))
    )


def tier_classify(windowed: DataFrame, master: DataFrame, keep_thresholds: bool = False) -> DataFrame:
    """Grade windowed catches against their species' thresholds.

    Species missing from the master, or without a trophy threshold, drop out
    (inner join).  The master is a fixed-size dimension; Spark broadcasts it on
    its own size estimate and falls back to a shuffle join beyond the limit.
    """
    graded = windowed.join(graded_master(master), "species", "inner")
    graded = graded.withColumn("tier", tier_of(F.col("weight_g"), F.col("trophy_g"), F.col("rare_trophy_g")))
    front = [c for c in windowed.columns if c != "species"]
    ordered = [*front[:2], "species", *front[2:], "tier"] if front[:2] == ["id", "window_key"] \
        else ["species", *front, "tier"]
    if keep_thresholds:
        return graded.select(*ordered, "trophy_g", "rare_trophy_g")
    return graded.select(*ordered)
