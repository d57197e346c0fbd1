"""Card refresh at one ``as_of`` (published as a versioned table), and scores over the whole history.

The history does not loop over cycles: ``operators.history`` gives the features of all
sites at all cycles in one job, and the forest scores them together.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitecast.config import DEFAULT_HISTORY_START, SETTINGS, as_utc
from bitecast.operators import history as hist
from bitecast.operators import scoring as sc
from bitecast.operators.catalog import favorites_apply
from bitecast.operators.forest import Forest
from bitecast.sources.tables import Tables

def cards_at(t: Tables, as_of) -> DataFrame:
    best = sc.best_site(sc.site_scores(t.catches, t.species_master, Forest.from_nodes(t.forest_nodes), as_of))
    return sc.all_cards(t.species_master, best)


def score_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cards of every master species in both windows at one ``as_of``, with ``as_of`` echoed."""
    as_of = as_utc(as_of)
    return cards_at(Tables(spark, data_dir), as_of).withColumn("as_of", F.lit(as_of))


def publish_version(cards: DataFrame, store_dir: str, as_of) -> str:
    """Write a complete new cards version and only then point readers at it.

    Versions live in ``{store_dir}/cards/v=...``; the pointer file names the
    latest complete version.  A failed write never moves the pointer.
    """
    version = f"{as_utc(as_of):%Y%m%dT%H%M%S}-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    path = os.path.join(store_dir, "cards", f"v={version}")
    cards.write.parquet(path)
    pointer = os.path.join(store_dir, "cards_current", f"v={version}")
    cards.sparkSession.createDataFrame([(path,)], "path string").coalesce(1).write.text(pointer)
    return path


def publish_cards(spark: SparkSession, data_dir: str, store_dir: str, as_of=None) -> str:
    """Publish the cards of a table folder at ``as_of`` as a new version."""
    return publish_version(score_refresh(spark, data_dir, as_of), store_dir, as_of)


def current_cards(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest published cards version."""
    pointers = spark.read.text(os.path.join(store_dir, "cards_current"))
    latest = pointers.select(F.max("value").alias("p")).first()["p"]
    return spark.read.parquet(latest)


def _scored_cycles(t: Tables, start, end, top_bait: bool = False) -> DataFrame:
    return sc.score_features(hist.cycle_features(t.catches, t.species_master, start, end, top_bait),
                             Forest.from_nodes(t.forest_nodes))


def site_history(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Each site's score and state at every 15-minute cycle from start to end, for trend views.

    A site has no row at cycles whose window holds none of its catches.
    """
    scored = _scored_cycles(Tables(spark, data_dir), start or DEFAULT_HISTORY_START, end)
    return scored.select(*hist.CYCLE_KEYS, "state", "score", "low_sample", "n_total")


def card_replay(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Each species' card (state, score, records, site) at every 15-minute cycle from start to end.

    Rows exist only where the card has records.
    """
    scored = _scored_cycles(Tables(spark, data_dir), start or DEFAULT_HISTORY_START, end)
    keys = ["cycle_at", "species", "window_key"]
    return sc.best_site(scored.select(*keys, "state", "score", "n_total", "waterbody"), keys).select(
        *keys, "state", "score", "n_total", F.col("waterbody").alias("top_waterbody"))


def watch_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Tell users which species on their watchlist became active in the last 24 hours, where and on what bait.

    A card wakes when it is active or strong and was neither one cycle earlier.  A card that
    wakes several times gives several alerts.
    """
    as_of = as_utc(as_of)
    t = Tables(spark, data_dir)
    keys = ["cycle_at", "species", "window_key"]
    scored = _scored_cycles(t, as_of - _dt.timedelta(hours=24), as_of, top_bait=True)
    best = sc.best_site(scored.select(*keys, "state", "score", "n_total", "waterbody", "top_bait"), keys)
    cycle = F.expr(f"INTERVAL {SETTINGS.cycle_minutes} MINUTES")
    order = Window.partitionBy("species", "window_key").orderBy("cycle_at")  # at most one row per cycle of a day
    follows = F.lag("cycle_at").over(order) == F.col("cycle_at") - cycle
    awake = F.col("state").isin("active", "strong")
    woken = (best.withColumn("previous_state", F.when(follows, F.lag("state").over(order)).otherwise("inactive"))
             .filter(awake & ~F.col("previous_state").isin("active", "strong"))
             .filter(F.col("cycle_at") > F.lit(as_of - _dt.timedelta(hours=24))))
    watched = favorites_apply(t.favorite_changes).select("user_id", "species")
    users = t.users.select(F.col("id").alias("user_id")).distinct()
    return (woken.join(watched, "species").join(users, "user_id", "left_semi").select(
        "user_id", "species", "window_key", "cycle_at", "previous_state", "state", "score",
        F.col("waterbody").alias("top_waterbody"), "top_bait"))


def write_alerts(spark: SparkSession, data_dir: str, store_dir: str, as_of=None) -> str:
    """Write the alerts of the 24 hours up to ``as_of``; a repeated run replaces its own rows."""
    as_of = as_utc(as_of)
    path = os.path.join(store_dir, "watch_alerts", f"as_of={as_of:%Y%m%dT%H%M%S}")
    watch_alerts(spark, data_dir, as_of).write.mode("overwrite").parquet(path)
    return path
