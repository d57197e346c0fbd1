"""Cross-filtered drill-downs of one species' records.

A viewer picks at most one selection (a waterbody, a bait or a single record)
and, independently, a trophy-or-better toggle.  Bait ranking and recent
trophies use every filter; the place distribution ignores a waterbody
selection so the other places stay visible.  Site scores never change with the
filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bitecast.functions.display import kst_short, weight_text
from bitecast.operators.features import has_bait

SPECIES_WINDOW = ["species", "window_key"]


@dataclass(frozen=True)
class Selection:
    """One optional selection plus the trophy toggle."""

    kind: str = "none"  # none | waterbody | bait | record
    value: object = None
    trophy_only: bool = False

    def predicate(self, ignore_waterbody: bool = False) -> Column:
        cond = F.lit(True)
        if self.kind == "waterbody" and not ignore_waterbody:
            cond = F.col("waterbody") == F.lit(self.value)
        elif self.kind == "bait":
            # A NULL bait never matches (the comparison is NULL, hence false).
            cond = F.coalesce(F.col("bait") == F.lit(self.value), F.lit(False))
        elif self.kind == "record":
            cond = F.col("id") == F.lit(int(self.value))
        elif self.kind not in ("none", "waterbody"):
            raise ValueError(f"unknown selection kind {self.kind!r}")
        if self.trophy_only:
            cond = cond & F.col("tier").isin("trophy", "rare")
        return cond


def cross_filter(records: DataFrame, sel: Selection) -> DataFrame:
    """Both forms of the filtered records: 'all' (every filter) and 'places' (no waterbody selection)."""
    cols = ["id", "window_key", "species", "waterbody", "bait", "tier", "weight_g", "first_seen"]
    forms = F.array(
        F.when(sel.predicate(False), F.lit("all")),
        F.when(sel.predicate(True), F.lit("places")),
    )
    return (records.select(*cols).withColumn("form", F.explode(F.filter(forms, lambda f: f.isNotNull())))
            .select("form", *cols))


def record_detail(records: DataFrame) -> DataFrame:
    """Display rows: tier, weight text and KST 'MM-dd HH:mm' of first sighting."""
    return records.select(
        "id", "window_key", "species", "tier", "weight_g", weight_text(F.col("weight_g")).alias("weight_text"),
        "waterbody", "bait", "player", "caught_date", kst_short(F.col("first_seen")).alias("time_kst"))


def bait_ranking(filtered: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` raw baits per species and window, with the share of all records that have a bait.

    The denominator is taken before the cut.  The share multiplies first and
    rounds half up, as the ranking shows it.
    """
    counts = (filtered.filter(has_bait(F.col("bait")))
              .groupBy(*SPECIES_WINDOW, "bait").agg(F.count(F.lit(1)).alias("n")))
    total_w = Window.partitionBy(*SPECIES_WINDOW)
    rank_w = Window.partitionBy(*SPECIES_WINDOW).orderBy(F.col("n").desc(), F.col("bait").asc())
    ranked = (counts.withColumn("total", F.sum("n").over(total_w))
              .withColumn("position", F.row_number().over(rank_w).cast("int"))
              .filter(F.col("position") <= k))
    share = F.floor(F.col("n") * F.lit(100.0) / F.col("total") + F.lit(0.5)).cast("long")
    return ranked.select(*SPECIES_WINDOW, "position", "bait", "n", F.col("total").cast("long"),
                         share.alias("share"))


def place_distribution(filtered_places: DataFrame, all_records: DataFrame, habitats: DataFrame,
                       site_scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` waterbodies by filtered count, habitats filled with 0, each with its site score and state.

    Only species with at least one record in the window get rows.
    """
    present = all_records.select(*SPECIES_WINDOW).distinct()
    counts = filtered_places.groupBy(*SPECIES_WINDOW, "waterbody").agg(F.count(F.lit(1)).alias("n"))
    hab = present.join(habitats.select("species", "waterbody").distinct(), "species", "inner")
    cand = (counts.join(hab, [*SPECIES_WINDOW, "waterbody"], "full_outer")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    scores = site_scores.select(*SPECIES_WINDOW, "waterbody", "score", "state")
    cand = cand.join(scores, [*SPECIES_WINDOW, "waterbody"], "left")
    w = Window.partitionBy(*SPECIES_WINDOW).orderBy(F.col("n").desc(), F.col("waterbody").asc())
    ranked = cand.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return ranked.select(*SPECIES_WINDOW, "position", "waterbody", "n",
                         F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
                         F.coalesce(F.col("state"), F.lit("inactive")).alias("state"))


def recent_trophies(filtered: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` newest trophy-or-rare records per species and window."""
    w = Window.partitionBy(*SPECIES_WINDOW).orderBy(F.col("first_seen").desc(), F.col("id").desc())
    ranked = (filtered.filter(F.col("tier").isin("trophy", "rare"))
              .withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k))
    return ranked.select(*SPECIES_WINDOW, "position", "id", "tier", "weight_g", "waterbody", "bait", "first_seen")
