"""Report debounce, validation and leaderboards on hand-built rows (users and reports are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from bitecast.operators import leaderboard as lb
from bitecast.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 6, 10, 12, 0, 0)


def events(spark, rows):
    """rows: (id, user_id, species, waterbody, window_key, label, seconds after T0)."""
    return spark.createDataFrame(
        [(i, u, s, w, k, lab, T0 + dt.timedelta(seconds=sec)) for i, u, s, w, k, lab, sec in rows],
        SCHEMAS["report_events"]).withColumn("source", F.lit("user"))


def users_table(spark):
    rows = [(1, "admin", "Boss", True), (21, "mara", "Mara", True), (22, "joon", "Joon", True), (23, "ivo", "Ivo", True),
            (24, "shy", "Shy", False), (25, "blank", "", True), (26, "legacy", "Legacy", None), (27, "idle", "Idle", True)]
    return spark.createDataFrame([(i, u, n, v, dt.datetime(2026, 1, 1)) for i, u, n, v in rows], SCHEMAS["users"])


def reports_table(spark, counts, when=dt.datetime(2026, 6, 10, 10, 0)):
    rows, rid = [], 0
    for uid, n, species, at in counts:
        for _ in range(n):
            rid += 1
            rows.append((rid, uid, species, "active", "today", *([None] * 16), "user", at or when))
    return spark.createDataFrame(rows, SCHEMAS["reports"])


AS_OF = dt.datetime(2026, 6, 13, 0, 0)


def test_leaderboard_order_and_eligibility(spark):
    early, late, last_week = (dt.datetime(2026, 6, *at) for at in ((9, 7), (9, 8), (7, 18, 59)))
    reports = reports_table(spark, [(21, 2, "perch", late), (22, 2, "eel", late), (23, 2, "eel", early), (26, 4, "eel", late),
                                    (24, 9, "eel", late), (25, 8, "eel", late), (1, 7, "eel", late), (23, 30, "eel", last_week)])
    users = users_table(spark)
    board = lb.weekly_leaderboard(reports, users, AS_OF).orderBy("position").collect()
    assert [(r["user_id"], r["n_reports"]) for r in board] == [(26, 4), (23, 2), (22, 2), (21, 2)]
    ranks = {r["user_id"]: (r["n_reports"], r["rank"]) for r in lb.user_rank(reports, users, AS_OF).collect()}
    assert [ranks[i] for i in (26, 23, 22, 21)] == [(4, 1), (2, 2), (2, 3), (2, 4)]
    assert [ranks[i] for i in (24, 25, 1)] == [(9, None), (8, None), (7, None)]
    activity = {r["user_id"]: r["n_reports"] for r in lb.user_activity(reports, users, AS_OF).collect()}
    assert (activity[27], activity[23], activity[24]) == (0, 2, 9)


def test_most_reported_species(spark):
    last_week = dt.datetime(2026, 6, 5)
    reports = reports_table(spark, [(21, 2, "perch", None), (22, 1, "bream", None), (24, 1, "bream", None), (23, 1, "eel", None),
                                    (1, 6, "pike", None), (21, 5, "eel", last_week)])
    top = lb.top_reported(reports, users_table(spark), AS_OF).orderBy("position").collect()
    assert [(r["species"], r["n_reports"]) for r in top] == [("bream", 2), ("perch", 2), ("eel", 1)]


def test_upgrade_defaults(spark):
    from bitecast.plans.feedback import upgrade_users

    old = spark.createDataFrame([(9, "legacy", dt.datetime(2025, 1, 1))], "id long, username string, created_at timestamp")
    cur = old.unionByName(users_table(spark).limit(0), allowMissingColumns=True)
    row = upgrade_users(cur).first()
    assert row["nickname"] is None and row["leaderboard_visible"] is True
