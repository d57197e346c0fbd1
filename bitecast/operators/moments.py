"""Site features at any number of moments, from one pass over the catches of each site and day.

Catches are merged by site, bait and sighting. The moments of a day then meet, in one group per
site, the catches that their windows can reach: those of the day and the day before. So a catch
is sent twice at most, however many moments look at it. Inside a group, running totals over the
catches in time order answer all moments together.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.config import SETTINGS
from bitecast.functions.bait import bait_family
from bitecast.operators import features as feat
from bitecast.operators.windows import distinct_catches, tier_classify
from bitecast.session import ship_by_value

ship_by_value(sys.modules[__name__])

HOUR = 3_600_000_000
WINDOWS = {key: hours * HOUR for key, hours in SETTINGS.windows.items()}
DAY = max(WINDOWS.values())  # no window reaches further back than the day before
CELLS = 1 << 22  # of a table of counts by moment and bait
SUMS = [*feat.COUNT_COLUMNS, "w_sum"]
_GROUP = ["species", "waterbody", "day"]
_FOUND = ("species string, waterbody string, window_key string, at long, n_rare long, n_trophy long, n_normal long, n_total long, "
          "w_sum long, w_max long, w_min long, trophy_g long, rare_trophy_g long, n_with_bait long, top_n long, top_bait string, "
          "n_with_family long, family_top_n long")


def merged_catches(catches: DataFrame, master: DataFrame) -> DataFrame:
    """Graded catches merged by site, bait and sighting, each with the days whose moments can see it."""
    seen = catches.where("first_seen IS NOT NULL").select("id", "species", "waterbody", "weight_g", "bait", "first_seen")
    at = F.unix_micros("first_seen")
    days = F.sequence(F.floor(at / DAY), F.floor((at + DAY) / DAY))
    # Copies of a catch and the catches of a merged row are of one group, so one exchange serves all steps up to the groups.
    parts = int(catches.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # groups take time, so few bytes still need all tasks
    dealt = seen.withColumn("day", F.explode(days)).repartition(parts, *_GROUP)
    rows = feat.tier_stats(tier_classify(distinct_catches(dealt), master, keep_thresholds=True), [*_GROUP, "bait", "first_seen"])
    named = {name: F.when(feat.has_bait(F.col(name)), F.col(name)) for name in ("bait", "family")}
    return rows.withColumn("family", bait_family("bait")).withColumns(named).withColumn("at", at).drop("first_seen")


def _most_frequent(names: pa.Array, n: np.ndarray, cuts: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
    """Catches with a name, those with the most frequent one, and that name, between the cuts ``low`` and ``high``.

    Of equally frequent names the smallest one counts.
    """
    coded = names.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order) + 1, np.int64)
    rank[order], rank[-1] = np.arange(len(order)), -1
    code = rank[coded.indices.fill_null(len(order)).to_numpy()]
    part = np.searchsorted(cuts, np.arange(len(n)), "right")
    use = (code >= 0) & (part < len(cuts))
    code, part, n = code[use], part[use], n[use]
    total = np.bincount(part, n, len(cuts)).cumsum()
    top, best = np.zeros(len(low)), np.zeros(len(low), np.int64)
    width = max(1, CELLS // (len(cuts) + len(low)))
    by_code = np.argsort(code, kind="stable") if len(order) > width else slice(None)
    code, part, n = code[by_code], part[by_code], n[by_code]
    for first in range(0, len(order), width):
        size = min(width, len(order) - first)
        own = slice(*np.searchsorted(code, (first, first + size))) if len(order) > width else slice(None)
        held = np.bincount(part[own] * size + code[own] - first, n[own], len(cuts) * size).reshape(-1, size).cumsum(0)
        held = held[high] - held[low]
        name = held.argmax(1)
        count = held[np.arange(len(low)), name]
        better = count > top
        top[better], best[better] = count[better], name[better] + first
    found = pa.array(order[best] if len(order) else best, mask=top == 0)
    return total[high] - total[low], top, coded.dictionary.take(found)


def _window(rows: pa.Table, seen: np.ndarray, at: np.ndarray, length: int) -> dict:
    """Sums, extremes and top baits over the catches of ``[at - length, at]``, for each moment that has any."""
    low, high = np.searchsorted(seen, at - length), np.searchsorted(seen, at, "right")
    at, low, high = (x[low < high] for x in (at, low, high))
    if not len(at):
        return {}
    _, one, same = np.unique(low * (len(seen) + 1) + high, return_index=True, return_inverse=True)
    low, high = low[one], high[one]  # moments between two changes of the window see the same catches
    cuts = np.unique(np.concatenate((low, high)))
    out = {}
    for name in SUMS:
        total = np.concatenate(([0], rows[name].fill_null(0).to_numpy().cumsum()))
        out[name] = pa.array(total[high] - total[low])
    low, high = np.searchsorted(cuts, low), np.searchsorted(cuts, high)
    pairs = np.stack((low, high), 1).ravel()
    none = np.iinfo(np.int64)
    for name, pick, empty in (("w_max", np.maximum, none.min), ("w_min", np.minimum, none.max)):
        weight = rows[name].fill_null(empty).to_numpy()
        parts = np.append(pick.reduceat(weight[:cuts[-1]], cuts[:-1]), empty)
        value = pick.reduceat(parts, pairs)[::2]
        out[name] = pa.array(value, mask=value == empty)
    n = rows["n_total"].to_numpy()
    for name, columns in (("bait", ("n_with_bait", "top_n", "top_bait")), ("family", ("n_with_family", "family_top_n", "family"))):
        with_name, top, best = _most_frequent(rows[name], n, cuts, low, high)
        out |= dict(zip(columns, (pa.array(with_name.astype(np.int64)), pa.array(top.astype(np.int64)), best)))
    return {"at": pa.array(at)} | {name: values.take(pa.array(same.ravel())) for name, values in out.items()}


_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, _FOUND.split(", "))])


def _answered(key: tuple, table: pa.Table, asked: dict[str, np.ndarray]) -> pa.Table:
    """What the windows hold that end at the ``asked`` moments, from the catches of one group."""
    if not table.num_rows or not any(map(len, asked.values())):
        return _SCHEMA.empty_table()
    rows = table.take(pc.sort_indices(table, [("at", "ascending")])).combine_chunks()
    rows = {name: rows[name].combine_chunks() for name in (*SUMS, "at", "w_max", "w_min", "bait", "family", "trophy_g", "rare_trophy_g")}
    out = []
    for window, at in asked.items():
        found = _window(rows, rows["at"].to_numpy(), at, WINDOWS[window])
        if found:
            found |= {"species": key[0].as_py(), "waterbody": key[1].as_py(), "window_key": window,
                      "trophy_g": pc.max(rows["trophy_g"]).as_py(), "rare_trophy_g": pc.max(rows["rare_trophy_g"]).as_py()}
            size = len(found["at"])
            out.append(pa.table([v if isinstance(v := found[field.name], pa.Array) else pa.repeat(pa.scalar(v, field.type), size)
                                 for field in _SCHEMA], schema=_SCHEMA))
    return pa.concat_tables(out) if out else _SCHEMA.empty_table()


def _at_moments(key, table, moments):
    return _answered(key, table, {k: np.sort(moments.filter(pc.equal(moments["window_key"], k))["at"].to_numpy()) for k in WINDOWS})


def _at_cycles(first: int, last: int, step: int):
    def run(key, table):
        day = key[2].as_py()
        begin = max(first, first - (first - day * DAY) // step * step)
        return _answered(key, table, dict.fromkeys(WINDOWS, np.arange(begin, min(last, (day + 1) * DAY - 1) + 1, step)))
    return run


def _features(found: DataFrame, time: str) -> DataFrame:
    return found.select(
        "species", "waterbody", "window_key", F.timestamp_micros("at").alias(time), *feat.COUNT_COLUMNS,
        feat.share_percent(F.col("top_n"), F.col("n_with_bait")).alias("consistency"), "top_bait",
        feat.share_percent(F.col("family_top_n"), F.col("n_with_family")).alias("family_consistency"),
        *feat.ratio_columns(F.col("w_max"), F.col("w_min"), F.col("w_sum"), F.col("n_total"), F.col("trophy_g"), F.col("rare_trophy_g")))


def features_at(moments: DataFrame, catches: DataFrame, master: DataFrame, time: str) -> DataFrame:
    """Features of the site of each distinct (species, waterbody, window_key, ``time``) that has catches in its window."""
    at = F.unix_micros(time)
    asked = moments.dropna(subset=["species", "waterbody", time]).select(
        *(F.col(c).alias(c) for c in ("species", "waterbody", "window_key")), at.alias("at"), F.floor(at / DAY).alias("day"))
    rows = merged_catches(catches, master).groupBy(*_GROUP).cogroup(asked.groupBy(*_GROUP))
    return _features(rows.applyInArrow(_at_moments, _FOUND), time)


def features_at_cycles(catches: DataFrame, master: DataFrame, first: int, last: int, step: int, time: str) -> DataFrame:
    """Features of every site with catches in its window, every ``step`` microseconds from ``first`` to ``last``."""
    rows = merged_catches(catches, master).where(F.col("day").between(first // DAY, last // DAY))
    return _features(rows.groupBy(*_GROUP).applyInArrow(_at_cycles(first, last, step), _FOUND), time)
