"""Per-site activity features: tier counts, bait shares and weight ratios.

A site is (species, window_key, waterbody).  Every feature is built from
mergeable partial aggregates (counts, sums, max, min, per-bait counts), so the
same code serves one ``as_of``, a replay over many cycles and point-in-time
report snapshots: pre-aggregate at a fine key, then regroup.  Partial
aggregation before each shuffle keeps a crowded site from landing whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE_KEYS = ["species", "window_key", "waterbody"]

RATIO_COLUMNS = ["trophy_ratio_max", "trophy_ratio_min", "trophy_ratio_avg",
                 "rare_ratio_max", "rare_ratio_min", "rare_ratio_avg"]

COUNT_COLUMNS = ["n_rare", "n_trophy", "n_normal", "n_total"]


def has_bait(bait: Column) -> Column:
    return bait.isNotNull() & (bait != "")


def tier_stats(tiered: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per tier, weight sum/max/min and the species thresholds per key."""
    tier = F.col("tier")
    return tiered.groupBy(*keys).agg(
        F.count_if(tier == "rare").alias("n_rare"),
        F.count_if(tier == "trophy").alias("n_trophy"),
        F.count_if(tier == "normal").alias("n_normal"),
        F.count(F.lit(1)).alias("n_total"),
        F.sum("weight_g").alias("w_sum"),
        F.max("weight_g").alias("w_max"),
        F.min("weight_g").alias("w_min"),
        F.max("trophy_g").alias("trophy_g"),
        F.max("rare_trophy_g").alias("rare_trophy_g"),
    )


def regroup_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial tier stats to a coarser key."""
    return stats.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
        F.sum("w_sum").alias("w_sum"),
        F.max("w_max").alias("w_max"),
        F.min("w_min").alias("w_min"),
        F.max("trophy_g").alias("trophy_g"),
        F.max("rare_trophy_g").alias("rare_trophy_g"),
    )


def share_percent(top_n: Column, total: Column) -> Column:
    """Whole-percent share as a card shows it: (top / total) * 100, half to even; 0 when no total."""
    return F.when(total > 0, F.rint((top_n / total) * F.lit(100.0))).otherwise(F.lit(0.0)).cast("long")


def round4(x: Column) -> Column:
    """Half-to-even rounding to four places."""
    return F.rint(x * F.lit(10000.0)) / F.lit(10000.0)


def ratio_columns(w_max: Column, w_min: Column, w_sum: Column, n: Column,
                  trophy_g: Column, rare_g: Column) -> list[Column]:
    """Weight over threshold: max, min and exact mean, to four places.

    A missing or zero threshold gives NULL ratios.
    """
    out = []
    for prefix, thr in (("trophy", trophy_g), ("rare", rare_g)):
        ok = thr.isNotNull() & (thr != 0) & (n > 0)
        t = thr.cast("double")
        out += [
            F.when(ok, round4(w_max / t)).alias(f"{prefix}_ratio_max"),
            F.when(ok, round4(w_min / t)).alias(f"{prefix}_ratio_min"),
            F.when(ok, round4(w_sum.cast("double") / (n.cast("double") * t))).alias(f"{prefix}_ratio_avg"),
        ]
    return out


def with_family(baits: DataFrame) -> DataFrame:
    """Add the bait family of each per-bait row (once per distinct row, not per catch)."""
    from bitecast.functions.bait import bait_family

    if "family" in baits.columns:
        return baits
    return baits.withColumn("family", bait_family("bait"))


def bait_partials(tiered: DataFrame, keys: list[str]) -> DataFrame:
    """Tier stats per key and raw bait (NULL and '' kept as their own groups).

    Everything a site feature needs merges from these rows, so the windowed
    catches are aggregated once per (key, bait) before any other shuffle.
    """
    return tier_stats(tiered, [*keys, "bait"])


def regroup_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge per-bait partials to coarser keys, keeping the bait (and a precomputed family)."""
    extra = ["family"] if "family" in partials.columns else []
    return regroup_stats(partials, [*keys, "bait", *extra])


def site_features(partials: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Counts, consistency, family consistency, top bait and ratios per key, from per-bait partials.

    A straight chain of aggregations, (key, bait) -> (key, family) -> key, so
    the partials are computed once: each family keeps its own best raw bait,
    and the best of those is the key's top bait.
    """
    keys = keys or SITE_KEYS
    hb = has_bait(F.col("bait"))
    n = F.col("n_total")
    stat_aggs = [*[F.sum(c).alias(c) for c in COUNT_COLUMNS],
                 F.sum("w_sum").alias("w_sum"), F.max("w_max").alias("w_max"), F.min("w_min").alias("w_min"),
                 F.max("trophy_g").alias("trophy_g"), F.max("rare_trophy_g").alias("rare_trophy_g")]
    best_bait = F.min_by(F.col("bait"), F.when(hb, F.struct((-n).alias("neg_n"), F.col("bait"))))
    per_family = with_family(partials).groupBy(*keys, "family").agg(
        *stat_aggs,
        best_bait.alias("best_bait"),
        F.max(F.when(hb, n)).alias("best_n"),
        F.sum(F.when(hb, n)).alias("with_bait"),
    )
    fam_ok = has_bait(F.col("family"))
    best = F.col("best_bait")
    top = F.min_by(best, F.when(best.isNotNull(), F.struct((-F.col("best_n")).alias("neg_n"), best)))
    site = per_family.groupBy(*keys).agg(
        *stat_aggs,
        top.alias("top_bait"),
        F.max("best_n").alias("top_n"),
        F.sum("with_bait").alias("n_with_bait"),
        F.max(F.when(fam_ok, F.col("n_total"))).alias("fam_top_n"),
        F.sum(F.when(fam_ok, F.col("n_total"))).alias("fam_total"),
    )
    n_with = F.coalesce(F.col("n_with_bait"), F.lit(0))
    return site.select(
        *keys,
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        share_percent(F.col("top_n"), n_with).alias("consistency"),
        F.when(n_with > 0, F.col("top_bait")).alias("top_bait"),
        share_percent(F.col("fam_top_n"), F.coalesce(F.col("fam_total"), F.lit(0))).alias("family_consistency"),
        *ratio_columns(F.col("w_max"), F.col("w_min"), F.col("w_sum"), F.col("n_total"),
                       F.col("trophy_g"), F.col("rare_trophy_g")),
        n_with.cast("long").alias("n_with_bait"),
    )


def features_from_tiered(tiered: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Site features straight from tiered catch rows (with thresholds kept)."""
    keys = keys or SITE_KEYS
    return site_features(bait_partials(tiered, keys), keys)
