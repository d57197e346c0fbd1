"""Site scores, best sites and species cards.

A site with fewer than ``min_sample`` records is 'inactive' with score 0 and
is never sent through the model.  A species' card is its best site: highest
score, then most records, then the smallest waterbody name.  State plays no
part in choosing that site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitecast.config import SETTINGS, as_utc
from bitecast.functions.calendar import hours_since_reset_value
from bitecast.operators import features as feat
from bitecast.operators.ranking import global_rank
from bitecast.operators.forest import Forest, expected_score, predicted_class, state_name, with_probabilities
from bitecast.operators.windows import rolling_window, tier_classify, window_keys

CARD_COLUMNS = ["species", "window_key", "state", "score", "low_sample", "n_rare", "n_trophy", "n_normal",
                "n_total", "consistency", "family_consistency", "top_bait", "top_waterbody"]

SITE_SCORE_COLUMNS = ["species", "window_key", "waterbody", "n_rare", "n_trophy", "n_normal", "n_total",
                      "consistency", "top_bait", "family_consistency", *feat.RATIO_COLUMNS,
                      "hours_since_reset", "p", "state", "score", "low_sample"]


def score_features(features: DataFrame, forest: Forest) -> DataFrame:
    """Apply the sample gate, then the forest, to a feature table.

    Needs the forest inputs as columns (see ``FOREST_FEATURES``); adds ``p``,
    ``state``, ``score`` and ``low_sample``.
    """
    low = F.col("n_total") < F.lit(SETTINGS.min_sample)
    scored = with_probabilities(features, forest, "p_all")
    p_all = F.col("p_all")
    return scored.select(
        *[F.col(f"`{c}`") for c in features.columns],
        F.when(~low, p_all).alias("p"),
        F.when(low, F.lit("inactive")).otherwise(state_name(predicted_class(p_all))).alias("state"),
        F.when(low, F.lit(0.0)).otherwise(expected_score(p_all)).alias("score"),
        low.alias("low_sample"),
    )


def site_scores(catches: DataFrame, master: DataFrame, forest: Forest, as_of=None, windows=None) -> DataFrame:
    """Features, gate, probabilities, state and score for every site in the windows."""
    as_of = as_utc(as_of)
    tiered = tier_classify(rolling_window(catches, as_of, windows), master, keep_thresholds=True)
    features = feat.features_from_tiered(tiered)
    features = features.select("*", F.lit(hours_since_reset_value(as_of)).alias("hours_since_reset"))
    return score_features(features, forest).select(*SITE_SCORE_COLUMNS)


def best_site(scores: DataFrame, keys: tuple | list = ("species", "window_key")) -> DataFrame:
    """The representing site per species and window (and cycle, where ``keys`` has it), plus the site count.

    Expressed as an aggregate over one struct that begins with the sort key, so partial aggregation
    runs before the shuffle and no value is sent twice.
    """
    keep = [c for c in scores.columns if c not in keys]
    order = [(-F.col("score")).alias("score"), (-F.col("n_total")).alias("n_total"), F.col("waterbody")]
    rest = [c for c in keep if c not in ("score", "n_total", "waterbody")]
    best = scores.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("best"), F.count(F.lit(1)).alias("n_sites"))
    values = [(-F.col(f"best.{c}")).alias(c) if c in ("score", "n_total") else F.col(f"best.{c}") for c in keep]
    return best.select(*keys, *values, "n_sites")


def empty_card_values() -> dict:
    return {
        "state": F.lit("inactive"), "score": F.lit(0.0), "low_sample": F.lit(True),
        "n_rare": F.lit(0).cast("long"), "n_trophy": F.lit(0).cast("long"), "n_normal": F.lit(0).cast("long"),
        "n_total": F.lit(0).cast("long"), "consistency": F.lit(0).cast("long"),
        "family_consistency": F.lit(0).cast("long"),
        "top_bait": F.lit(None).cast("string"), "top_waterbody": F.lit(None).cast("string"),
    }


def species_windows(species: DataFrame, windows=None) -> DataFrame:
    """Every species row once per window key (no cross join)."""
    keys = F.array(*[F.lit(k) for k in window_keys(windows)])
    return species.withColumn("window_key", F.explode(keys))


def cards_for(species_windows_df: DataFrame, best: DataFrame, keys: tuple | list = ("species", "window_key")) -> DataFrame:
    """Cards for the given rows of ``keys``: the best site, or an empty card."""
    b = best.select(*keys,
                    *[F.col(c).alias(f"b_{c}") for c in CARD_COLUMNS[2:-1]],
                    F.col("waterbody").alias("b_top_waterbody"))
    joined = species_windows_df.join(b, list(keys), "left")
    has = F.col("b_n_total").isNotNull()
    empty = empty_card_values()
    cols = [F.when(has, F.col(f"b_{c}")).otherwise(empty[c]).alias(c) for c in CARD_COLUMNS[2:]]
    extra = [c for c in species_windows_df.columns if c not in ("species", "window_key")]
    return joined.select("species", "window_key", *cols, *extra)


def all_cards(master: DataFrame, best: DataFrame, windows=None) -> DataFrame:
    """One card per master species and window; species without records get empty cards."""
    return cards_for(species_windows(master.select("species").distinct(), windows), best)


def rank_cards(cards: DataFrame, partition: list[str]) -> DataFrame:
    """Position within ``partition``: non-inactive cards by score desc, then inactive by n_total desc, then species."""
    inactive = F.col("state") == "inactive"
    order = [inactive.asc(), F.when(~inactive, F.col("score")).desc(), F.when(inactive, F.col("n_total")).desc(),
             F.col("species").asc()]
    if not partition:
        return global_rank(cards, order, "position")
    w = Window.partitionBy(*partition).orderBy(*order)
    return cards.withColumn("position", F.row_number().over(w).cast("int"))


def top_active(cards: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` non-inactive cards per window by score, then record count, then species."""
    w = Window.partitionBy("window_key").orderBy(F.col("score").desc(), F.col("n_total").desc(),
                                                 F.col("species").asc())
    ranked = cards.filter(F.col("state") != "inactive").withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("position") <= k).select(
        "window_key", "position", "species", "state", "score", "n_total", "top_waterbody", "top_bait")
