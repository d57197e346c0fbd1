"""Species catalog, watchlists and small audits of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.functions.display import kst_long


def favorites_apply(changes: DataFrame) -> DataFrame:
    """Apply a watchlist change log: per (user_id, species) the change with the largest seq decides.

    'add' keeps the pair, 'remove' drops it; repeated adds and removes of absent
    pairs are harmless.  ``added_seq`` is the seq of the deciding add.
    """
    last = changes.groupBy("user_id", "species").agg(
        F.max_by("op", "seq").alias("op"), F.max("seq").alias("added_seq"))
    return last.filter(F.col("op") == "add").select("user_id", "species", "added_seq")


def favorite_counts(watchlist: DataFrame) -> DataFrame:
    return watchlist.groupBy("species").agg(F.count(F.lit(1)).alias("n_favorites"))


def top_favorites(watchlist: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` species with the most favourites, ties by name."""
    from bitecast.operators.ranking import top_k

    ranked = top_k(favorite_counts(watchlist), [F.col("n_favorites").desc(), F.col("species").asc()], k)
    return ranked.select("position", "species", "n_favorites")


def catalog_favorites(users: DataFrame, master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The whole catalog for every user with the user's favourite flag and each species' favourite count.

    The user x species grid is the requested output.  The catalog is folded into one array row
    that is attached to every user, and the array is exploded in place, so the user table is
    never shuffled to build the grid.
    """
    species = master.select("species").distinct()
    counts = favorite_counts(watchlist)
    catalog = species.join(counts, "species", "left").withColumn(
        "n_favorites", F.coalesce(F.col("n_favorites"), F.lit(0)).cast("long"))
    catalog_row = catalog.agg(F.collect_list(F.struct("species", "n_favorites")).alias("catalog"))
    uids = users.select(F.col("id").alias("user_id")).distinct()
    grid = (uids.join(catalog_row, how="inner")
            .select("user_id", F.explode("catalog").alias("c")).select("user_id", "c.species", "c.n_favorites"))
    flagged = grid.join(watchlist.select("user_id", "species", F.lit(True).alias("is_favorite")),
                        ["user_id", "species"], "left")
    return flagged.select("user_id", "species", F.coalesce(F.col("is_favorite"), F.lit(False)).alias("is_favorite"),
                          "n_favorites", F.lit(True).alias("exists"))


def catalog_search(master: DataFrame, query: str = "") -> DataFrame:
    """Master species whose name contains the trimmed query, case-sensitively, in name order."""
    q = (query or "").strip()
    from bitecast.operators.ranking import global_rank

    hits = master if q == "" else master.filter(F.col("species").contains(F.lit(q)))
    ranked = global_rank(hits.select("species", "trophy_g", "rare_trophy_g"), [F.col("species").asc()])
    return ranked.select("position", "species", "trophy_g", "rare_trophy_g")


def freshness(catches: DataFrame, as_of) -> DataFrame:
    """Latest first sighting at or before ``as_of`` as KST text, whether data exists, and the catch count."""
    seen = catches.filter(F.col("first_seen") <= F.lit(as_of))
    agg = seen.agg(F.max("first_seen").alias("last_first_seen"), F.count_distinct("id").alias("n_catches"))
    return agg.select("last_first_seen", kst_long(F.col("last_first_seen")).alias("last_collected_kst"),
                      (F.col("n_catches") > 0).alias("has_data"), F.col("n_catches").cast("long"))


def habitat_seed(catches: DataFrame, habitats: DataFrame) -> DataFrame:
    """Habitat map plus every observed (species, waterbody) pair, flagged by origin."""
    observed = catches.select("species", "waterbody").distinct().withColumn("observed", F.lit(True))
    mapped = habitats.select("species", "waterbody").distinct().withColumn("mapped", F.lit(True))
    both = observed.join(mapped, ["species", "waterbody"], "full_outer")
    return both.select("species", "waterbody", F.coalesce(F.col("observed"), F.lit(False)).alias("observed"),
                       F.coalesce(F.col("mapped"), F.lit(False)).alias("mapped"))


def unknown_species(catches: DataFrame, master: DataFrame) -> DataFrame:
    """Collected species missing from the master, with distinct catch count and earliest sighting."""
    missing = catches.join(master.select("species"), "species", "left_anti")
    return missing.groupBy("species").agg(F.count_distinct("id").alias("n_catches"),
                                          F.min("first_seen").alias("first_seen_min"))
