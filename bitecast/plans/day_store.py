"""A store of catches and appearances by day, in which collection and retention touch few days.

Every write adds a *part* with one folder per day of first sighting; an appearance lies with its
catch. Small version files list the parts of each day, and the newest one is the store. A part
counts only once a version lists it, so a job that stops halfway changes nothing and can be repeated,
and of two jobs that write at once the later one fails.

* Collection asks a Bloom filter per day which days may hold the keys it has seen, and compares
  keys exactly with the catches of those days only.
* Retention takes whole days off the list and rewrites at most the day in which the cutoff lies.
  The baits of expired catches enter the archive with the same version, so each is archived once.

Folders that no version lists any more are left in place: readers may still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bitecast.config import as_utc
from bitecast.functions import key_filter
from bitecast.operators import ingest as ing
from bitecast.operators import retention as ret
from bitecast.operators.features import has_bait
from bitecast.operators.weight_sketches import weight_sketches, weight_stats
from bitecast.session import create_text, ensure_conf, newest_text, written
from bitecast.sources.tables import SCHEMAS

_CATCH = [f.name for f in SCHEMAS["catches"].fields]
_APPEARANCE = [f.name for f in SCHEMAS["appearances"].fields]
_FILTERS = "slice int, bits binary"
_SKETCHES = "species string, bait string, n long, w_sum long, w_max long, sketch binary"


def _day() -> Column:
    return F.date_format("first_seen", "yyyy-MM-dd")


class DayStore:
    """Catches, appearances and the bait archive under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_conf(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, folder: str, catches: DataFrame, appearances: DataFrame,
               keys_per_day: int = 1_000_000) -> DayStore:
        """Start a store with the given rows; fails if there is one.

        Appearances without a catch are left out. ``keys_per_day`` sets the size of the filters: on days with
        more new catches they rule out fewer days, which costs time but changes no result.
        """
        store = cls(spark, folder)
        state = {"slices": -(-keys_per_day // key_filter.KEYS_PER_SLICE), "catches": {}, "appearances": {}, "filters": {},
                 "archive": [], "retention_at": None}
        rows = catches.filter("first_seen IS NOT NULL").dropDuplicates(["id"])
        store._add(state, rows, ret.remaining_appearances(appearances, rows).join(
            rows.select(F.col("id").alias("catch_id"), "first_seen"), "catch_id"))
        store._publish(0, state)
        return store

    # -- reading --

    def catches(self, days: Iterable[str] | None = None) -> DataFrame:
        """Stored catches, of the given days of first sighting (``2026-06-13``) or all."""
        return self._read("catches", SCHEMAS["catches"], self._state()[1], days)

    def appearances(self, days: Iterable[str] | None = None) -> DataFrame:
        """Stored appearances of the catches of the given days, or all."""
        return self._read("appearances", SCHEMAS["appearances"], self._state()[1], days)

    def bait_archive(self) -> DataFrame:
        """Species, bait and weight of every expired catch that had a bait."""
        return self._archive("bait_archive", SCHEMAS["bait_archive"])

    def bait_weight_stats(self) -> DataFrame:
        """Archived weight distribution per species and bait, from the sketches that each retention run left."""
        return weight_stats(self._archive("weight_sketches", _SKETCHES))

    def retention_at(self) -> str | None:
        """Time of evaluation of the latest retention run that removed catches, as ISO text."""
        return self._state()[1]["retention_at"]

    # -- collection --

    def days_with(self, keys: DataFrame) -> list[str]:
        """The days that may hold catches with any of these natural keys; no day that holds one is missing."""
        _, state = self._state()
        filters = None
        for day in sorted(state["filters"]):
            rows = self._read("filters", _FILTERS, state, [day]).withColumn("day", F.lit(day))
            filters = rows if filters is None else filters.unionByName(rows)
        if filters is None:
            return []
        found = key_filter.groups_with(filters, keys, ing.NATURAL_KEY, state["slices"], "day")
        return sorted(r["day"] for r in found.collect())  # at most one row per stored day

    def take_in(self, pages: DataFrame) -> DataFrame:
        """Add the new catches and appearances of landed pages; returns the new catches.

        Taking in the same pages again adds nothing.
        """
        version, state = self._state()
        records = written(ing.valid_records(ing.board_rows(pages)), "records")
        keys = records.select(*ing.NATURAL_KEY).distinct()
        days = self.days_with(keys)
        stored = written(self._read("catches", SCHEMAS["catches"], state, days).join(keys, ing.NATURAL_KEY, "left_semi")
                         .select(*_CATCH), "stored")
        fresh = written(ing.new_catches(records, stored).select(*_CATCH), "fresh")
        owner = stored.unionByName(fresh).groupBy(*ing.NATURAL_KEY).agg(F.min(F.struct("id", "first_seen")).alias("c"))
        seen = ing.new_appearances(records, stored, self._read("appearances", SCHEMAS["appearances"], state, days))
        apps = written(seen.join(owner, ing.NATURAL_KEY).select(
            F.col("c.id").alias("catch_id"), "category", "region", "rank", "seen_at", F.col("c.first_seen").alias("first_seen")), "apps")
        if not (fresh.isEmpty() and apps.isEmpty()):
            self._add(state, fresh, apps)
            self._publish(version + 1, state)
        return fresh

    # -- retention --

    def expire(self, as_of=None) -> dict:
        """Archive the baits of expired catches, then take those catches and their appearances out.

        Reads the expired days and the one in which the cutoff lies. Running it again changes nothing.
        """
        version, state = self._state()
        cutoff = ret.cutoff_of(as_of)
        edge = f"{cutoff:%Y-%m-%d}"
        past = [day for day in state["catches"] if day < edge]
        old = self._read("catches", SCHEMAS["catches"], state, [*past, edge])
        gone = old.filter(ret.expired(old, as_of))
        counts = gone.groupBy((_day() == edge).alias("edge")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(has_bait(F.col("bait"))).alias("baits")).collect()
        result = {"cutoff": cutoff, "n_archived": sum(r["baits"] for r in counts), "n_pruned": sum(r["n"] for r in counts),
                  "days_dropped": sorted(past), "days_rewritten": [edge] if any(r["edge"] for r in counts) else []}
        if not counts:
            return result
        part = uuid.uuid4().hex
        ret.archive_rows(old, as_of).write.parquet(f"{self.folder}/bait_archive/{part}")
        archived = self.spark.read.schema(SCHEMAS["bait_archive"]).parquet(f"{self.folder}/bait_archive/{part}")
        weight_sketches(archived).write.parquet(f"{self.folder}/weight_sketches/{part}")
        state["archive"].append(part)
        state["retention_at"] = as_utc(as_of).isoformat()
        kept = ret.remaining_catches(self._read("catches", SCHEMAS["catches"], state, [edge]), as_of)
        apps = self._read("appearances", SCHEMAS["appearances"], state, [edge]).join(
            kept.select(F.col("id").alias("catch_id"), "first_seen"), "catch_id")
        for table in ("catches", "appearances", "filters"):
            for day in [*past, *result["days_rewritten"]]:
                state[table].pop(day, None)
        if result["days_rewritten"]:
            self._add(state, kept, apps)
        self._publish(version + 1, state)
        return result

    # -- parts and versions --

    def _state(self) -> tuple[int, dict]:
        newest = newest_text(self.spark, f"{self.folder}/versions")
        if newest is None:
            raise FileNotFoundError(f"no store in {self.folder}")
        return int(newest[0].split(".")[0]), json.loads(newest[1])

    def _publish(self, version: int, state: dict) -> None:
        create_text(self.spark, f"{self.folder}/versions/{version:012d}.json", json.dumps(state))

    def _read(self, table: str, schema: StructType | str, state: dict, days: Iterable[str] | None) -> DataFrame:
        listed = state[table]
        paths = [f"{self.folder}/{table}/{part}/day={day}" for day in (listed if days is None else days)
                 for part in listed.get(day, [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _archive(self, table: str, schema: StructType | str) -> DataFrame:
        paths = [f"{self.folder}/{table}/{part}" for part in self._state()[1]["archive"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _add(self, state: dict, catches: DataFrame, appearances: DataFrame) -> None:
        """Write rows as a new part and list its days in ``state``; appearances bring their catch's ``first_seen``."""
        part = uuid.uuid4().hex
        dated = catches.withColumn("day", _day())
        tables = {"catches": dated.select(*_CATCH, "day"),
                  "appearances": appearances.select(*_APPEARANCE, _day().alias("day")),
                  "filters": key_filter.build(dated, ing.NATURAL_KEY, state["slices"], "day")}
        for table, rows in tables.items():
            path = f"{self.folder}/{table}/{part}"
            rows.write.partitionBy("day").parquet(path)
            days = self.spark.read.schema(rows.schema).parquet(path).select("day").distinct()
            for row in days.collect():  # at most one row per day
                state[table].setdefault(str(row["day"]), []).append(part)
