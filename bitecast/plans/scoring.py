"""Scoring jobs over stored tables: windows, tiers, site features, scores and cards.

Each function takes ``(spark, data_dir, ...)``, reads the stored tables of that
folder and returns a DataFrame.  ``as_of`` replaces the wall clock everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitecast.config import as_utc
from bitecast.functions.bait import bait_family as bait_family_expr
from bitecast.functions.calendar import hours_since_reset, week_start
from bitecast.operators import features as feat
from bitecast.operators import scoring as sc
from bitecast.operators.forest import FOREST_FEATURES, Forest, expected_score, predicted_class, state_name, \
    with_probabilities
from bitecast.operators.windows import rolling_window as rolling_window_op
from bitecast.operators.windows import tier_classify as tier_classify_op
from bitecast.operators.windows import window_keys
from bitecast.sources.tables import Tables


def _tiered(t: Tables, as_of, keep_thresholds=False, windows=None) -> DataFrame:
    return tier_classify_op(rolling_window_op(t.catches, as_of, windows), t.species_master, keep_thresholds)


def rolling_window(spark: SparkSession, data_dir: str, as_of=None, windows=None) -> DataFrame:
    """Catches first seen in the last 6 h or 24 h before ``as_of``, one row per catch and window."""
    return rolling_window_op(Tables(spark, data_dir).catches, as_of, windows)


def tier_classify(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every windowed catch graded rare / trophy / normal against its species thresholds."""
    return _tiered(Tables(spark, data_dir), as_of)


def tier_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Disjoint tier counts and total per site; ``n_trophy_shown`` is rare plus trophy."""
    stats = feat.tier_stats(_tiered(Tables(spark, data_dir), as_of, True), feat.SITE_KEYS)
    return stats.select(*feat.SITE_KEYS, *feat.COUNT_COLUMNS,
                        (F.col("n_rare") + F.col("n_trophy")).alias("n_trophy_shown"))


def bait_consistency(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Most frequent raw bait per site with its whole-percent share of catches that have a bait."""
    tiered = _tiered(Tables(spark, data_dir), as_of, True)
    return feat.features_from_tiered(tiered).select(*feat.SITE_KEYS, "top_bait", "consistency", "n_with_bait")


def family_consistency(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of the most frequent bait family per site, beside the raw bait share."""
    tiered = _tiered(Tables(spark, data_dir), as_of, True)
    return feat.features_from_tiered(tiered).select(
        *feat.SITE_KEYS, "n_total", "n_with_bait", "top_bait", "consistency", "family_consistency")


def bait_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary from every distinct raw bait (catches and archive) to its family key."""
    t = Tables(spark, data_dir)
    baits = t.catches.select("bait").union(t.bait_archive.select("bait"))
    baits = baits.filter(feat.has_bait(F.col("bait"))).groupBy("bait").agg(F.count(F.lit(1)).alias("n_rows"))
    return baits.select("bait", bait_family_expr("bait").alias("family"), "n_rows")


def ratio_stats(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Weight-over-threshold max, min and mean per site, and pooled per species (waterbody NULL)."""
    stats = feat.tier_stats(_tiered(Tables(spark, data_dir), as_of, True), feat.SITE_KEYS)
    pooled = feat.regroup_stats(stats, ["species", "window_key"]).withColumn(
        "waterbody", F.lit(None).cast("string"))

    def ratios(df):
        return df.select(*feat.SITE_KEYS, *feat.ratio_columns(
            F.col("w_max"), F.col("w_min"), F.col("w_sum"), F.col("n_total"),
            F.col("trophy_g"), F.col("rare_trophy_g")))

    return ratios(stats).unionByName(ratios(pooled))


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report event with the start of its game week and hours since that reset."""
    ev = Tables(spark, data_dir).report_events.select("id", "labeled_at").dropDuplicates(["id"])
    return ev.select("id", "labeled_at", week_start(F.col("labeled_at")).alias("week_start"),
                     hours_since_reset(F.col("labeled_at")).alias("hours_since_reset"))


def site_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Features, sample gate, class probabilities, state and score for every site in both windows."""
    t = Tables(spark, data_dir)
    return sc.site_scores(t.catches, t.species_master, Forest.from_nodes(t.forest_nodes), as_of)


def best_site(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per species and window, the site with the highest score, then most records."""
    return sc.best_site(site_scores(spark, data_dir, as_of)).select(
        "species", "window_key", "waterbody", "state", "score", "n_total", "n_sites")


def all_cards(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One card per master species in both windows, empty cards included."""
    t = Tables(spark, data_dir)
    best = sc.best_site(sc.site_scores(t.catches, t.species_master, Forest.from_nodes(t.forest_nodes), as_of))
    return sc.all_cards(t.species_master, best)


def top_active(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The five most active species per window."""
    return sc.top_active(all_cards(spark, data_dir, as_of))


def activity_brief(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every master species' 24-hour card, ranked: active cards by score, then inactive by records.

    The ranking spans one row per master species (a fixed-size dimension), so a
    single ordered partition is bounded by the catalog size.
    """
    cards = all_cards(spark, data_dir, as_of).filter(F.col("window_key") == "today")
    ranked = sc.rank_cards(cards, [])
    return ranked.select("position", "species", "state", "score", "top_waterbody", "top_bait", "consistency",
                         "n_total", (F.col("n_rare") + F.col("n_trophy")).alias("n_trophy_shown"))


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored report snapshot with the imported forest."""
    t = Tables(spark, data_dir)
    reports = t.reports.select("id", *FOREST_FEATURES).dropDuplicates(["id"])
    return with_probabilities(reports, Forest.from_nodes(t.forest_nodes)).select("id", "p")


def ordinal_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored report's forest probabilities as a state and a 0-100 score (no sample gate)."""
    p = F.col("p")
    return forest_score(spark, data_dir).select(
        "id", predicted_class(p).alias("pred"), state_name(predicted_class(p)).alias("state"),
        expected_score(p).alias("score"))


def sample_coverage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of sites that reach the minimum sample, per window (every window, even without sites)."""
    from bitecast.config import SETTINGS
    from bitecast.operators.windows import window_keys

    counts = tier_counts(spark, data_dir, as_of)
    out = counts.groupBy("window_key").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count_if(F.col("n_total") >= SETTINGS.min_sample).alias("n_sites_min"))
    keys = spark.createDataFrame([(k,) for k in window_keys()], "window_key string")
    out = keys.join(out, "window_key", "left").fillna(0, ["n_sites", "n_sites_min"])
    return out.select("window_key", "n_sites", "n_sites_min",
                      F.when(F.col("n_sites") > 0, F.col("n_sites_min") / F.col("n_sites")).alias("share"))


def family_lift(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Among sites with enough records, how often and how far family share beats raw bait share."""
    from bitecast.config import SETTINGS

    sites = family_consistency(spark, data_dir, as_of).filter(F.col("n_total") >= SETTINGS.min_sample)
    lift = F.col("family_consistency") - F.col("consistency")
    return sites.groupBy("window_key").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count_if(lift > 0).alias("n_lifted"),
        (F.count_if(lift > 0) / F.count(F.lit(1))).alias("share_lifted"),
        F.avg(lift).alias("mean_lift"),
        F.max(lift).alias("max_lift"),
        F.max_by(F.struct(F.col("consistency").alias("from_pct"), F.col("family_consistency").alias("to_pct"),
                          F.col("species"), F.col("waterbody")),
                 F.struct(lift, F.col("species"), F.col("waterbody"))).alias("largest"),
    ).select("window_key", "n_sites", "n_lifted", "share_lifted", "mean_lift", "max_lift",
             "largest.from_pct", "largest.to_pct", F.col("largest.species").alias("largest_species"),
             F.col("largest.waterbody").alias("largest_waterbody"))


def bait_vocabulary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many raw baits, single baits and bait families occur per window, and how much the families save."""
    keys = spark.createDataFrame([(k,) for k in window_keys()], "window_key string")
    raw = rolling_window_op(Tables(spark, data_dir).catches, as_of).filter(feat.has_bait(F.col("bait"))).select(
        "window_key", "bait").distinct()
    single = F.explode(F.transform(F.split("bait", ";"), lambda part: F.regexp_replace(part, r"(?U)^\s+|\s+$", "")))
    parts = raw.select("window_key", single.alias("part")).filter("part <> ''").distinct().withColumn(
        "family", bait_family_expr("part"))
    counts = parts.groupBy("window_key").agg(F.count(F.lit(1)).alias("n_components"),
                                             F.count_distinct("family").alias("n_families"))
    out = keys.join(raw.groupBy("window_key").agg(F.count(F.lit(1)).alias("n_baits")), "window_key", "left").join(
        counts, "window_key", "left").fillna(0)
    return out.select("window_key", "n_baits", "n_components", "n_families",
                      (1 - F.try_divide("n_families", "n_components")).alias("reduction"))
