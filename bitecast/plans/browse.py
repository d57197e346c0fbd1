"""Read-side jobs: drill-downs, watchlists, the catalog and small audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitecast.config import as_utc
from bitecast.functions.display import kst_short, weight_text
from bitecast.operators import catalog as cat
from bitecast.operators import facets as fc
from bitecast.operators import scoring as sc
from bitecast.operators.forest import Forest
from bitecast.operators.windows import rolling_window, tier_classify
from bitecast.sources.tables import Tables


def _records(t: Tables, as_of) -> DataFrame:
    """Tiered records with the catch's player and date, one per (id, window_key)."""
    return tier_classify(rolling_window(t.catches, as_of, more=("player", "caught_date")), t.species_master)


def _selection(kind="none", value=None, trophy_only=False) -> fc.Selection:
    return fc.Selection(kind or "none", value, bool(trophy_only))


def cross_filter(spark: SparkSession, data_dir: str, as_of=None, kind="none", value=None,
                 trophy_only=False) -> DataFrame:
    """Records under the selection and trophy toggle, in both forms ('all' and 'places')."""
    t = Tables(spark, data_dir)
    return fc.cross_filter(tier_classify(rolling_window(t.catches, as_of), t.species_master),
                           _selection(kind, value, trophy_only))


def record_detail(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per-record display rows with weight text and KST time."""
    return fc.record_detail(_records(Tables(spark, data_dir), as_of))


def bait_ranking(spark: SparkSession, data_dir: str, as_of=None, kind="none", value=None,
                 trophy_only=False) -> DataFrame:
    """Top 15 raw baits per species and window under the filter."""
    t = Tables(spark, data_dir)
    recs = tier_classify(rolling_window(t.catches, as_of), t.species_master)
    return fc.bait_ranking(recs.filter(_selection(kind, value, trophy_only).predicate(False)))


def place_distribution(spark: SparkSession, data_dir: str, as_of=None, kind="none", value=None,
                       trophy_only=False) -> DataFrame:
    """Top 10 waterbodies per species and window by filtered count, habitats filled with 0."""
    t = Tables(spark, data_dir)
    recs = tier_classify(rolling_window(t.catches, as_of), t.species_master)
    scores = sc.site_scores(t.catches, t.species_master, Forest.from_nodes(t.forest_nodes), as_of)
    places = recs.filter(_selection(kind, value, trophy_only).predicate(True))
    return fc.place_distribution(places, recs, t.species_waterbodies, scores)


def recent_trophies(spark: SparkSession, data_dir: str, as_of=None, kind="none", value=None,
                    trophy_only=False) -> DataFrame:
    """The eight newest trophy or rare records per species and window under the filter."""
    t = Tables(spark, data_dir)
    recs = tier_classify(rolling_window(t.catches, as_of), t.species_master)
    return fc.recent_trophies(recs.filter(_selection(kind, value, trophy_only).predicate(False)))


def species_detail(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per species and window: card, thresholds, ordered records, per-site scores and habitats.

    This is the nested page form; ``record_detail`` and ``site_scores`` are the
    flat tables behind it.  Records are grouped per species and window, which
    is what a detail page shows.
    """
    t = Tables(spark, data_dir)
    scores = sc.site_scores(t.catches, t.species_master, Forest.from_nodes(t.forest_nodes), as_of)
    cards = sc.all_cards(t.species_master, sc.best_site(scores))
    recs = _records(t, as_of)
    rec_struct = F.struct(
        (-F.unix_micros(F.col("first_seen"))).alias("k1"), (-F.col("id")).alias("k2"),
        F.struct("id", "tier", weight_text(F.col("weight_g")).alias("weight_text"), "waterbody", "bait", "player",
                 kst_short(F.col("first_seen")).alias("time_kst")).alias("r"))
    rec_lists = recs.groupBy("species", "window_key").agg(F.array_sort(F.collect_list(rec_struct)).alias("rs"))
    rec_lists = rec_lists.select("species", "window_key", F.transform("rs", lambda x: x["r"]).alias("records"))
    site_maps = scores.groupBy("species", "window_key").agg(
        F.map_from_entries(F.collect_list(F.struct("waterbody", F.struct("score", "state")))).alias("sites"))
    habitats = t.species_waterbodies.groupBy("species").agg(
        F.array_sort(F.collect_set("waterbody")).alias("habitats"))
    master = t.species_master.select("species", "trophy_g", "rare_trophy_g")
    out = (cards.join(master, "species", "left").join(rec_lists, ["species", "window_key"], "left")
           .join(site_maps, ["species", "window_key"], "left").join(habitats, "species", "left"))
    rec_type = "array<struct<id:bigint,tier:string,weight_text:string,waterbody:string,bait:string," \
               "player:string,time_kst:string>>"
    return out.select(
        "species", "window_key", "state", "score", "n_total", "top_bait", "top_waterbody", "trophy_g",
        "rare_trophy_g", weight_text(F.col("trophy_g")).alias("trophy_text"),
        weight_text(F.col("rare_trophy_g")).alias("rare_text"),
        F.coalesce(F.col("records"), F.expr(f"cast(array() as {rec_type})")).alias("records"),
        F.coalesce(F.col("sites"), F.expr("cast(map() as map<string,struct<score:double,state:string>>)"))
        .alias("sites"),
        F.coalesce(F.col("habitats"), F.expr("cast(array() as array<string>)")).alias("habitats"))


def favorites_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's watchlist from the change log."""
    return cat.favorites_apply(Tables(spark, data_dir).favorite_changes)


def write_watchlist(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Materialise the watchlist table at ``out_path``; returns its row count."""
    wl = favorites_apply(spark, data_dir)
    wl.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).count()


def top_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five species with the most favourites."""
    return cat.top_favorites(favorites_apply(spark, data_dir))


def catalog_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog for every user with favourite flag and counts."""
    t = Tables(spark, data_dir)
    return cat.catalog_favorites(t.users, t.species_master, cat.favorites_apply(t.favorite_changes))


def dashboard(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each user's watchlist cards per window, ranked: active by score, then inactive by records."""
    t = Tables(spark, data_dir)
    best = sc.best_site(sc.site_scores(t.catches, t.species_master, Forest.from_nodes(t.forest_nodes), as_of))
    watch = cat.favorites_apply(t.favorite_changes).select("user_id", "species")
    cards = sc.cards_for(sc.species_windows(watch), best)
    ranked = sc.rank_cards(cards, ["user_id", "window_key"])
    return ranked.select("user_id", "window_key", "position", "species", "state", "score", "low_sample",
                         "n_total", "top_bait", "top_waterbody")


def catalog_search(spark: SparkSession, data_dir: str, query: str = "Carp") -> DataFrame:
    """Master species containing the trimmed query text, in name order."""
    return cat.catalog_search(Tables(spark, data_dir).species_master, query)


def freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Latest collection time as KST text and whether any catch data exists."""
    return cat.freshness(Tables(spark, data_dir).catches, as_utc(as_of))


def habitat_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habitat map with every observed species and waterbody pair added."""
    t = Tables(spark, data_dir)
    return cat.habitat_seed(t.catches, t.species_waterbodies)


def unknown_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected species missing from the master."""
    t = Tables(spark, data_dir)
    return cat.unknown_species(t.catches, t.species_master)
