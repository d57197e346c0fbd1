"""Views, archive analyses and writers on a folder of small made-up tables, with values worked out by hand.

Carp bite in the lake (40 catches, 400 to 790 minutes ago) and the river (two trophies without bait);
pike in the pond, within the last six hours.
"""

import datetime as dt
import os

import pytest

from builders import AS_OF, catches, forest, leaf, master
from bitecast.plans import browse, feedback, replay, scoring
from bitecast.sources.tables import SCHEMAS

LAKE_BAITS = ["Corn"] * 23 + ["Worm 1"] * 10 + ["Worm 2"] * 7
POND_BAITS = ["Grub 10"] * 3 + ["Grub 20"] * 2 + ["Fly"] * 2 + ["Moth"]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    rows = [(i, "carp", 100, "lake", bait, 400 + 10 * i) for i, bait in enumerate(LAKE_BAITS)]
    rows += [(50, "carp", 1500, "river", None, 500), (51, "carp", 2500, "river", "", 500)]
    rows += [(60 + i, "pike", 500, "pond", bait, 10 + 10 * i) for i, bait in enumerate(POND_BAITS)]
    tables = {
        "catches": catches(spark, [*rows, rows[0]]),
        "species_master": master(spark, [("carp", 1000, 2000), ("eel", 300, None), ("pike", 600, None)]),
        # More than nine records are a strong site, fewer an active one.
        "forest_nodes": forest(spark, [[(0, 3, 9.5, 1, 2, [0, 0, 0.5, 0.5]), leaf(1, [0, 0, 1, 0]), leaf(2, [0, 0, 0, 1])]]),
    }
    plain = {
        "species_waterbodies": [("carp", "lake"), ("carp", "marsh"), ("pike", "pond"), ("eel", "lake")],
        "users": [(i, name, None, None, AS_OF) for i, name in ((1, "admin"), (2, "mara"))],
        "favorite_changes": [(1, 2, "carp", "add"), (2, 2, "ghost", "add"), (3, 2, "pike", "add"), (4, 2, "pike", "remove"),
                             (5, 2, "pike", "add"), (6, 2, "eel", "add"), (7, 1, "carp", "add"), (8, 1, "carp", "remove")],
        "report_events": [(i, user, species, place, "today", label, AS_OF - dt.timedelta(minutes=m)) for i, user, species, place, label, m in [
            (1, 2, "carp", "lake", "active", 0), (2, 1, "carp", "river", "strong", 0), (3, 9, "carp", "lake", "active", 0),
            (4, 2, "eel", "lake", "bad", 0), (5, 2, "carp", "lake", "very active", 0), (6, 2, "carp", "lake", "active", 595)]],
        "bait_archive": [("carp", "Corn; Worm", 100), ("carp", " Worm ;Corn", 300), ("carp", "Corn; Corn", 5), ("carp", "Fly; Worm", 7),
                         ("carp", "Corn", 200), ("carp", "Corn", 400), ("carp", "Corn", None), (None, "Corn", 9), ("pike", None, 9)],
        "reports": [(2, 1, "carp", "possible", "today", *[None] * 16, None, AS_OF), (1, 2, "pike", "active", "6h", *[None] * 5, 3, "Fly, é",
                                                                                *[None] * 9, "user", AS_OF - dt.timedelta(hours=1))],
    }
    for name, data in plain.items():
        tables[name] = spark.createDataFrame(data, SCHEMAS[name])
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *cols, where="true"):
    return [tuple(r) for r in df.where(where).select(*(cols or df.columns)).collect()]


def test_cross_filter(spark, small):
    def count(**selection):
        found = browse.cross_filter(spark, small, **selection).groupBy("form").count().collect()
        return {r.form: r["count"] for r in found}

    assert count() == {"all": 58, "places": 58}  # pike count in both windows
    assert count(kind="waterbody", value="river") == {"all": 2, "places": 58}
    assert count(kind="bait", value="Corn") == {"all": 23, "places": 23}
    assert count(kind="record", value=60, trophy_only=False) == {"all": 2, "places": 2}
    assert count(kind="waterbody", value="lake", trophy_only=True) == {"places": 2}


def test_bait_ranking_rounds_half_up(spark, small):
    ranking = browse.bait_ranking(spark, small)
    cols = "position", "bait", "n", "total", "share"
    assert sorted(rows(ranking, *cols, where="species = 'carp'")) == [
        (1, "Corn", 23, 40, 58), (2, "Worm 1", 10, 40, 25), (3, "Worm 2", 7, 40, 18)]
    assert sorted(rows(ranking, *cols, where="species = 'pike' AND window_key = '6h'")) == [
        (1, "Grub 10", 3, 8, 38), (2, "Fly", 2, 8, 25), (3, "Grub 20", 2, 8, 25), (4, "Moth", 1, 8, 13)]


def test_card_shares_round_half_to_even(spark, small):
    shares = scoring.family_consistency(spark, small)
    cols = "waterbody", "consistency", "family_consistency"
    assert sorted(rows(shares, *cols, where="window_key = 'today'")) == [("lake", 57, 57), ("pond", 38, 62), ("river", 0, 0)]
    lift = scoring.family_lift(spark, small).where("window_key = 'today'").first()
    assert (lift.n_sites, lift.n_lifted, lift.mean_lift, lift.max_lift, lift.largest_waterbody) == (2, 1, 12.0, 24, "pond")


def test_places_and_trophies(spark, small):
    cols = "position", "waterbody", "n", "score", "state"
    carp = "species = 'carp'"
    assert sorted(rows(browse.place_distribution(spark, small), *cols, where=carp)) == [
        (1, "lake", 40, 100.0, "strong"), (2, "river", 2, 0.0, "inactive"), (3, "marsh", 0, 0.0, "inactive")]
    assert sorted(rows(browse.place_distribution(spark, small, trophy_only=True), *cols, where=carp)) == [
        (1, "river", 2, 0.0, "inactive"), (2, "lake", 0, 100.0, "strong"), (3, "marsh", 0, 0.0, "inactive")]
    assert sorted(rows(browse.recent_trophies(spark, small), "species", "position", "id", "tier")) == [
        ("carp", 1, 51, "rare"), ("carp", 2, 50, "trophy")]


def test_dashboard_and_detail(spark, small):
    board = browse.dashboard(spark, small)
    assert sorted(rows(board, "user_id", "position", "species", "score", where="window_key = 'today'")) == [
        (2, 1, "carp", 100.0), (2, 2, "pike", 66.7), (2, 3, "eel", 0.0), (2, 4, "ghost", 0.0)]
    assert [r[1] for r in sorted(rows(board, "position", "species", where="window_key = '6h'"))] == ["pike", "carp", "eel", "ghost"]
    page = browse.species_detail(spark, small).where("species = 'carp' AND window_key = 'today'").first()
    assert (page.trophy_text, page.rare_text, page.habitats) == ("1.0 kg", "2.0 kg", ["lake", "marsh"])
    assert {k: tuple(v) for k, v in page.sites.items()} == {"lake": (100.0, "strong"), "river": (0.0, "inactive")}
    assert len(page.records) == 42 and page.records[0].id == 0 and page.records[0].time_kst == "06-13 02:20"
    fresh = browse.freshness(spark, small).first()
    assert (fresh.last_collected_kst, fresh.has_data, fresh.n_catches) == ("2026-06-13 08:50:00", True, 50)
    catalog = browse.catalog_favorites(spark, small)
    assert sorted(rows(catalog, "user_id", "species", "is_favorite", "n_favorites")) == [
        (1, "carp", False, 1), (1, "eel", False, 1), (1, "pike", False, 1), (2, "carp", True, 1), (2, "eel", True, 1), (2, "pike", True, 1)]


def test_reports_are_checked_and_frozen(spark, small):
    checked = feedback.report_validate(spark, small)
    assert sorted(rows(checked, "id", "reject_reason", "source")) == [
        (1, None, "user"), (2, None, "admin"), (3, "unknown_user", None), (4, "no_records", "user"), (5, "bad_label", "user"),
        (6, None, "user")]
    frozen = {r.id: r for r in feedback.report_snapshot(spark, small).collect()}
    assert set(frozen) == {1, 2, 6}
    assert (frozen[1].n_total, frozen[1].score, frozen[1].top_bait, frozen[1].consistency) == (40, 100.0, "Corn", 57)
    river = frozen[2]
    assert (river.n_rare, river.n_trophy, river.score, river.top_bait) == (1, 1, 0.0, None)
    assert (river.trophy_ratio_max, river.trophy_ratio_min, river.trophy_ratio_avg, river.rare_ratio_max) == (2.5, 1.5, 2.0, 1.25)
    # Ten hours earlier only the later half of the lake's list had been caught.
    assert (frozen[6].n_total, frozen[6].top_bait, frozen[6].consistency, frozen[6].family_consistency) == (20, "Worm 1", 50, 85)


def test_writers(spark, small, tmp_path):
    out = str(tmp_path)
    assert browse.write_watchlist(spark, small, f"{out}/watchlist") == 4
    replay.publish_cards(spark, small, out, AS_OF - dt.timedelta(days=2))
    replay.publish_cards(spark, small, out)
    cards = replay.current_cards(spark, out)
    assert sorted(rows(cards, "species", "score", where="window_key = 'today'")) == [("carp", 100.0), ("eel", 0.0), ("pike", 66.7)]
    alerts = [spark.read.parquet(replay.write_alerts(spark, small, out)).count() for _ in range(2)]
    assert alerts[0] == alerts[1] == replay.watch_alerts(spark, small).count() > 0
    feedback.write_upgraded(spark, small, out)
    assert {r.leaderboard_visible for r in spark.read.parquet(f"{out}/users.parquet").collect()} == {True}
    assert spark.read.parquet(f"{out}/reports.parquet").count() == 2
    assert feedback.write_report_csv(spark, small, f"{out}/csv") == 2
    lines = [line for name in sorted(os.listdir(f"{out}/csv")) if name.endswith(".csv")
             for line in open(f"{out}/csv/{name}", encoding="utf-8").read().splitlines()]
    assert len(lines[0].split(",")) == 21 and lines[0].startswith("species,label,window,")
    assert '"Fly, é"' in lines[1] and lines[2].startswith("carp,possible,today,")  # the earlier report comes first
