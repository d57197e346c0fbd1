"""Feedback jobs: report intake, debounce, leaderboards and stored-report maintenance."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bitecast.config import SETTINGS, as_utc
from bitecast.models.training import training_set as training_rows
from bitecast.operators import leaderboard as lb
from bitecast.operators import reports as rp
from bitecast.operators.forest import Forest
from bitecast.session import path_exists, written
from bitecast.sources.tables import REPORT_COLUMNS, SNAPSHOT_COLUMNS, Tables

SNAPSHOT_OUT = ["id", *SNAPSHOT_COLUMNS]


def _event_bounds(events: DataFrame):
    """Time range of catches any event can see: [min(labeled_at) - widest window, max(labeled_at)]."""
    row = events.agg(F.min("labeled_at").alias("lo"), F.max("labeled_at").alias("hi")).collect()[0]
    if row["lo"] is None:
        return None, None
    widest = max(SETTINGS.windows.values())
    lo = as_utc(row["lo"]) - _dt.timedelta(hours=widest)
    return lo, as_utc(row["hi"])


def _checked(t: Tables) -> DataFrame:
    """Events (once per id) with validation columns. Sites are only counted for this, not scored."""
    events = rp.distinct_events(t.report_events)
    lo, hi = _event_bounds(events)
    counts = rp.record_counts(events.select(*rp.EVENT_KEY).distinct(), rp.sightings(t.catches, t.species_master, lo, hi))
    return rp.validate(rp.with_snapshots(events, counts, ["n_total"]), t.users)


SNAPSHOT_VALUES = [c for c in SNAPSHOT_COLUMNS if c != "top_waterbody"]


def report_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each report event with its reason, tagging admin or user source."""
    return _checked(Tables(spark, data_dir))


def _accepted_with_snapshot(t: Tables) -> DataFrame:
    accepted = written(_checked(t).filter(F.col("accepted")), "accepted")
    lo, hi = _event_bounds(accepted)
    snaps = rp.snapshot_features(accepted.select(*rp.EVENT_KEY).distinct(), t.catches, t.species_master,
                                 Forest.from_nodes(t.forest_nodes), lo, hi)
    return rp.with_snapshots(accepted, snaps, SNAPSHOT_VALUES).withColumn("top_waterbody", F.col("waterbody"))


def report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted event with its site's features, score and hours since reset at ``labeled_at``."""
    return _accepted_with_snapshot(Tables(spark, data_dir)).select(*SNAPSHOT_OUT)


def report_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events collapsed into 15-minute chains per (user, species, waterbody, window)."""
    return rp.debounce(_checked(Tables(spark, data_dir)).filter(F.col("accepted")))


def report_intake(spark: SparkSession, data_dir: str, processed_ids: DataFrame | None = None,
                  stored: DataFrame | None = None) -> DataFrame:
    """Stored reports after upserting the debounced, snapshotted new events.

    Items at most 15 minutes apart form chains; a chain holds at most one stored report and
    takes its id, wherever it stands.  A chain of events alone gets an id above all stored
    ones.  The last item gives label, snapshot, source and time.  ``processed_ids`` (column
    ``id``) lists events taken in by an earlier run; ``stored`` replaces the reports table.
    """
    t = Tables(spark, data_dir)
    stored = (t.reports if stored is None else stored).dropDuplicates(["id"])
    top = stored.agg(F.max("id")).first()[0] or 0
    low = t.report_events.agg(F.min("id")).first()[0] or 0
    new = _accepted_with_snapshot(t)
    if processed_ids is not None:
        new = new.join(processed_ids.select("id"), "id", "left_anti")
    items = new.select(*REPORT_COLUMNS).withColumn("is_event", F.lit(1)).unionByName(
        stored.select(*REPORT_COLUMNS).withColumn("is_event", F.lit(0)))
    key = ["user_id", "species", "top_waterbody", "window_key"]
    order = ["labeled_at", "is_event", "id"]
    chained = rp.chain_ids(items, key, order)
    before = Window.partitionBy(*key, "chain").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    chained = chained.withColumn("part", F.greatest(F.sum(1 - F.col("is_event")).over(before) - 1, F.lit(0)))
    rest = [c for c in REPORT_COLUMNS if c not in ("id", *key)]
    merged = chained.groupBy(*key, "chain", "part").agg(
        F.max(F.when(F.col("is_event") == 0, F.col("id"))).alias("stored_id"),
        F.min_by("id", F.struct(*order)).alias("event_id"), F.max_by(F.struct(*rest), F.struct(*order)).alias("last"))
    own = F.coalesce("stored_id", F.col("event_id") + F.lit(top + 1 - low)).alias("id")
    return merged.select(own, *key, "last.*").select(*REPORT_COLUMNS)


def _finished(spark: SparkSession, folder: str) -> DataFrame | None:
    return spark.read.parquet(folder) if path_exists(spark, folder) else None


def run_report_intake(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Take new events into the latest version of the reports and publish the next version.

    A version counts once the ids of its events are in the ledger, which is written last. A
    run that stopped before that leaves only files that nobody reads, and the next run
    repeats its work.  Without new events the latest version stays.
    """
    t = Tables(spark, data_dir)
    ledger_path = os.path.join(out_dir, "processed_event_ids")
    ledger = _finished(spark, ledger_path)
    latest = ledger.agg(F.max("version")).first()[0] if ledger is not None else None
    processed = ledger.select("id") if ledger is not None else None
    ids = rp.distinct_events(t.report_events).select("id")
    if latest is not None:
        ids = ids.join(processed, "id", "left_anti")
        if ids.isEmpty():
            path = os.path.join(out_dir, "reports", latest)
            return {"reports_path": path, "n_reports": spark.read.parquet(path).count()}
    version = _dt.datetime.now(_dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f")
    stored = spark.read.parquet(os.path.join(out_dir, "reports", latest)) if latest is not None else None
    reports_path = os.path.join(out_dir, "reports", version)
    report_intake(spark, data_dir, processed, stored).write.parquet(reports_path)
    rejects = _checked(t).filter(~F.col("accepted")).join(ids, "id", "left_semi")
    rejects.write.parquet(os.path.join(out_dir, "quarantine", version))
    ids.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(ledger_path)
    return {"reports_path": reports_path, "n_reports": spark.read.parquet(reports_path).count()}


def label_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Former names of the explore state mapped to 'explore', with the number of changes."""
    reports = Tables(spark, data_dir).reports.select("id", "label").dropDuplicates(["id"])
    changed = F.col("label").isin(*SETTINGS.explore_aliases)
    marked = reports.select("id", F.when(changed, F.lit("explore")).otherwise(F.col("label")).alias("label"),
                            changed.alias("changed"))
    n_changed = marked.filter(F.col("changed")).count()
    return marked.withColumn("n_changed", F.lit(n_changed).cast("long"))


def write_renamed_labels(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the reports table with current label names to a new path; returns how many changed."""
    reports = Tables(spark, data_dir).reports.dropDuplicates(["id"])
    old = F.col("label").isin(*SETTINGS.explore_aliases)
    reports.withColumn("label", F.when(old, F.lit("explore")).otherwise(F.col("label"))).write.parquet(out_path)
    return reports.where(old).count()


def user_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each user's stored reports since the weekly reset, 0 when none."""
    t = Tables(spark, data_dir)
    return lb.user_activity(t.reports, t.users, as_of)


def weekly_leaderboard(spark: SparkSession, data_dir: str, as_of=None, viewer_id: int = 1) -> DataFrame:
    """The ten eligible users with most reports this week."""
    t = Tables(spark, data_dir)
    return lb.weekly_leaderboard(t.reports, t.users, as_of, viewer_id)


def user_rank(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every active user's weekly count and position in the full leaderboard order."""
    t = Tables(spark, data_dir)
    return lb.user_rank(t.reports, t.users, as_of)


def top_reported(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The five species most reported this week by non-admin users."""
    t = Tables(spark, data_dir)
    return lb.top_reported(t.reports, t.users, as_of)


def upgrade_users(users: DataFrame) -> DataFrame:
    """Current user schema: one row per id, unset visibility means visible."""
    return users.dropDuplicates(["id"]).withColumn(
        "leaderboard_visible", F.coalesce(F.col("leaderboard_visible"), F.lit(True)))


def upgrade_reports(reports: DataFrame) -> DataFrame:
    """Current report schema: one row per id; text timestamps (with 'T' or a space) become typed."""
    ts = F.col("labeled_at")
    if dict(reports.dtypes).get("labeled_at") == "string":
        ts = F.coalesce(F.try_to_timestamp(F.regexp_replace(ts, "T", " ")), F.try_to_timestamp(ts))
    return reports.dropDuplicates(["id"]).withColumn("labeled_at", ts)


def schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and reports brought to the current schema, stacked with their fixed columns."""
    t = Tables(spark, data_dir)
    u = upgrade_users(t.users).select(
        F.lit("users").alias("table"), "id", "leaderboard_visible",
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("long").alias("family_consistency"))
    r = upgrade_reports(t.reports).select(
        F.lit("reports").alias("table"), "id", F.lit(None).cast("boolean").alias("leaderboard_visible"),
        "source", "family_consistency")
    return u.unionByName(r)


def write_upgraded(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write upgraded users and reports tables to new folders under ``out_dir``."""
    t = Tables(spark, data_dir)
    upgrade_users(t.users).write.mode("overwrite").parquet(os.path.join(out_dir, "users.parquet"))
    upgrade_reports(t.reports).write.mode("overwrite").parquet(os.path.join(out_dir, "reports.parquet"))


EXPORT_COLUMNS = [c for c in REPORT_COLUMNS if c not in ("id", "user_id")]


def report_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored reports as the 21-column training export, ordered by report time."""
    reports = Tables(spark, data_dir).reports.dropDuplicates(["id"])
    return (reports.select(*[F.col(c).alias("window") if c == "window_key" else F.col(c) for c in EXPORT_COLUMNS])
            .orderBy("labeled_at"))


def write_report_csv(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the export as UTF-8 CSV with a header, rows in report-time order; returns the row count."""
    df = report_export_csv(spark, data_dir)
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(out_path)
    return spark.read.option("header", True).csv(out_path).count()


def reporter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user's reports agree with the administrator's on the same site at about the same time.

    A report is compared with the mean class of the administrator's reports at most one window
    length away. Time is cut into stretches of that length, so that a busy site's reports
    only meet those of the neighbouring stretches.
    """
    t = Tables(spark, data_dir)
    admin = t.users.filter(F.col("username") == SETTINGS.admin_username).select(F.col("id").alias("user_id")).distinct()
    span = F.when(F.col("window_key") == "6h", 6 * 3_600_000_000).otherwise(24 * 3_600_000_000)
    site = ["species", "top_waterbody", "window_key"]
    reports = training_rows(t.reports, "user_id", "labeled_at").select(
        "id", "user_id", "y", *site, F.unix_micros("labeled_at").alias("at"), span.alias("span")).withColumn(
        "stretch", F.floor(F.col("at") / F.col("span")))
    near = F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.col("stretch") + step))
    trusted = reports.join(admin, "user_id", "left_semi").select(
        *site, near.alias("stretch"), F.col("at").alias("trusted_at"), F.col("y").alias("trusted_y"))
    own = reports.join(admin, "user_id", "left_anti")
    gaps = (own.join(trusted, [*site, "stretch"]).filter(F.abs(F.col("at") - F.col("trusted_at")) <= F.col("span"))
            .groupBy("user_id", "id").agg((F.max("y") - F.avg("trusted_y")).alias("gap")))
    gap = F.col("gap")
    compared = gaps.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_compared"),
                                           F.avg((F.abs(gap) <= 1).cast("double")).alias("within_one"),
                                           F.avg(F.abs(gap)).alias("mae"), F.avg(gap).alias("bias"))
    return own.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reports")).join(compared, "user_id", "left").fillna(
        0, ["n_compared"]).select("user_id", "n_reports", "n_compared", "within_one", "mae", "bias")
