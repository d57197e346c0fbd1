"""Weekly report counts, leaderboards and the most reported species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.config import SETTINGS, as_utc
from bitecast.functions.calendar import week_start_value
from bitecast.operators.ranking import global_rank, top_k


def this_week(reports: DataFrame, as_of) -> DataFrame:
    """Stored reports (once per id) made since the latest weekly reset, up to ``as_of``."""
    as_of = as_utc(as_of)
    since = week_start_value(as_of)
    return (reports.filter((F.col("labeled_at") >= F.lit(since)) & (F.col("labeled_at") <= F.lit(as_of)))
            .select("id", "user_id", "species", "labeled_at").dropDuplicates(["id"]))


def eligible(users: DataFrame) -> F.Column:
    """Visible (or unset), nicknamed and not the administrator."""
    visible = F.coalesce(F.col("leaderboard_visible"), F.lit(True))
    named = F.col("nickname").isNotNull() & (F.col("nickname") != "")
    return visible & named & (F.col("username") != SETTINGS.admin_username)


def distinct_users(users: DataFrame) -> DataFrame:
    return users.dropDuplicates(["id"])


def user_activity(reports: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Reports per user this week; users without reports get 0; unknown users are ignored."""
    counts = this_week(reports, as_of).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reports"))
    u = distinct_users(users).select(F.col("id").alias("user_id"))
    return u.join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n_reports"), F.lit(0)).cast("long").alias("n_reports"))


def _weekly_counts(reports: DataFrame, users: DataFrame, as_of) -> DataFrame:
    counts = this_week(reports, as_of).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.max("labeled_at").alias("last_at"))
    u = distinct_users(users).select(F.col("id").alias("user_id"), "nickname", eligible(users).alias("eligible"))
    return counts.join(u, "user_id", "inner")


def leader_order() -> list:
    """Count desc, earlier last report, nickname, then user id for a total order."""
    return [F.col("n_reports").desc(), F.col("last_at").asc(), F.col("nickname").asc(), F.col("user_id").asc()]


def weekly_leaderboard(reports: DataFrame, users: DataFrame, as_of, viewer_id: int = 1, k: int = 10) -> DataFrame:
    """Top ``k`` eligible users by reports this week, earlier last report, then nickname."""
    ranked = top_k(_weekly_counts(reports, users, as_of).filter(F.col("eligible")), leader_order(), k)
    return ranked.select("position", "user_id", "nickname", "n_reports", "last_at",
                         (F.col("user_id") == F.lit(viewer_id)).alias("is_viewer"))


def user_rank(reports: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Every user with reports this week: count and position in the full order (NULL if not eligible)."""
    counts = _weekly_counts(reports, users, as_of)
    ranked = global_rank(counts.filter(F.col("eligible")), leader_order(), "rank")
    others = counts.filter(~F.col("eligible")).withColumn("rank", F.lit(None).cast("int"))
    both = ranked.unionByName(others)
    return both.select("user_id", F.col("n_reports").cast("long"), "rank",
                       F.coalesce(F.col("rank") <= 10, F.lit(False)).alias("in_top10"))


def top_reported(reports: DataFrame, users: DataFrame, as_of, k: int = 5) -> DataFrame:
    """Top ``k`` species by reports this week from known non-admin users, ties by name."""
    u = distinct_users(users).filter(F.col("username") != SETTINGS.admin_username).select(
        F.col("id").alias("user_id"))
    counts = this_week(reports, as_of).join(u, "user_id", "inner").groupBy("species").agg(
        F.count(F.lit(1)).alias("n_reports"))
    return top_k(counts, [F.col("n_reports").desc(), F.col("species").asc()], k).select(
        "position", "species", "n_reports")
