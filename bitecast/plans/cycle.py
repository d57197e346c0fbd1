"""The whole 15-minute cycle: landed pages in, published cards out, with storage and retention on the way."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitecast.config import SETTINGS, as_utc
from bitecast.operators import ingest as ing
from bitecast.operators import scoring as sc
from bitecast.operators.catalog import unknown_species
from bitecast.operators.forest import Forest
from bitecast.operators.windows import rolling_window, tier_classify
from bitecast.plans.day_store import DayStore
from bitecast.plans.replay import publish_version
from bitecast.sources.tables import SCHEMAS, Tables

_CATCH = [f.name for f in SCHEMAS["catches"].fields]


def cycle_cards(stored: DataFrame, fresh: DataFrame, master: DataFrame, forest: Forest, as_of=None) -> DataFrame:
    """All cards over stored and new catches; ``n_new`` tells how many of a card's catches are new."""
    as_of = as_utc(as_of)
    every = stored.select(*_CATCH).unionByName(fresh.select(*_CATCH))
    cards = sc.all_cards(master, sc.best_site(sc.site_scores(every, master, forest, as_of)))
    site = ["species", "window_key", "top_waterbody"]
    new = (tier_classify(rolling_window(fresh, as_of), master).withColumnRenamed("waterbody", "top_waterbody")
           .groupBy(*site).agg(F.count(F.lit(1)).alias("n_new")))
    before = sc.CARD_COLUMNS.index("n_total") + 1
    return cards.join(new, site, "left").select(
        *sc.CARD_COLUMNS[:before], F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"), *sc.CARD_COLUMNS[before:],
        F.lit(as_of).alias("as_of"))


def _landed(pages: DataFrame, as_of) -> DataFrame:
    return pages.filter(F.col("fetched_at") <= F.lit(as_utc(as_of)))


def full_cycle(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The cards that a cycle at ``as_of`` publishes after taking in the pages landed by then."""
    t = Tables(spark, data_dir)
    records = ing.valid_records(ing.board_rows(_landed(t.board_pages, as_of)))
    return cycle_cards(t.catches, ing.new_catches(records, t.catches), t.species_master, Forest.from_nodes(t.forest_nodes), as_of)


def run_cycle(store: DayStore, pages: DataFrame, master: DataFrame, forest: Forest, out_dir: str, as_of=None) -> dict:
    """Take in landed pages, publish all cards, and on a UTC day's first cycle remove expired catches.

    Cards are published from the stored catches even if the pages can't be taken in; the error
    is raised once they are out. Species missing from the master are listed, for the catches of this
    cycle, under ``unknown_species`` in ``out_dir``. Only the days that the windows reach into are read.
    """
    as_of = as_utc(as_of)
    since = as_of - _dt.timedelta(hours=max(SETTINGS.windows.values()))
    days = [str(since.date() + _dt.timedelta(days=n)) for n in range((as_of.date() - since.date()).days + 1)]
    spark, failure = store.spark, None
    stored = store.catches(days)  # files that were listed before this cycle's are added
    fresh = spark.createDataFrame([], SCHEMAS["catches"])
    try:
        fresh = store.take_in(_landed(pages, as_of))
    except Exception as error:  # users keep getting cards while a board can't be read
        failure = error
    path = publish_version(cycle_cards(stored, fresh, master, forest, as_of), out_dir, as_of)
    unknown_species(fresh, master).write.mode("overwrite").parquet(
        os.path.join(out_dir, "unknown_species", f"as_of={as_of:%Y%m%dT%H%M%S}"))
    last = store.retention_at()
    due = last is None or as_utc(last).date() < as_of.date()
    expired = store.expire(as_of)["n_pruned"] if due else 0
    if failure is not None:
        raise failure
    return {"cards": path, "new_catches": fresh.count(), "expired": expired}
