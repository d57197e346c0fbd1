"""Stored tables: fixed schemas and readers.

Every table is Parquet with an explicit schema, so a file written by an older
version (missing columns) still reads, with the missing columns as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bitecast.session import ensure_conf

_S, _L, _I, _D, _TS, _B, _DT = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                                 T.TimestampType(), T.BooleanType(), T.DateType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SNAPSHOT_FIELDS = (
    ("n_rare", _L), ("n_trophy", _L), ("n_normal", _L), ("n_total", _L),
    ("consistency", _L), ("family_consistency", _L), ("top_bait", _S), ("top_waterbody", _S),
    ("score", _D), ("trophy_ratio_max", _D), ("trophy_ratio_min", _D), ("trophy_ratio_avg", _D),
    ("rare_ratio_max", _D), ("rare_ratio_min", _D), ("rare_ratio_avg", _D), ("hours_since_reset", _D),
)

SCHEMAS = {
    "board_pages": _schema(("url", _S), ("html", _S), ("fetched_at", _TS)),
    "board_cycles": _schema(("url", _S), ("html", _S), ("fetched_at", _TS)),
    "catches": _schema(("id", _L), ("species", _S), ("weight_g", _L), ("waterbody", _S), ("bait", _S),
                       ("player", _S), ("caught_date", _DT), ("source", _S), ("first_seen", _TS)),
    "appearances": _schema(("catch_id", _L), ("category", _S), ("region", _S), ("rank", _I),
                           ("seen_at", _TS)),
    "bait_archive": _schema(("species", _S), ("bait", _S), ("weight_g", _L)),
    "species_master": _schema(("species", _S), ("trophy_g", _L), ("rare_trophy_g", _L), ("added_at", _TS)),
    "species_waterbodies": _schema(("species", _S), ("waterbody", _S)),
    "threshold_lines": _schema(("line_no", _I), ("line", _S)),
    "forest_nodes": _schema(("tree", _I), ("node", _I), ("feature", _I), ("threshold", _D),
                            ("left_child", _I), ("right_child", _I), ("value", T.ArrayType(_D))),
    "users": _schema(("id", _L), ("username", _S), ("nickname", _S), ("leaderboard_visible", _B),
                     ("created_at", _TS)),
    "favorite_changes": _schema(("seq", _L), ("user_id", _L), ("species", _S), ("op", _S)),
    "report_events": _schema(("id", _L), ("user_id", _L), ("species", _S), ("waterbody", _S),
                             ("window_key", _S), ("label", _S), ("labeled_at", _TS)),
    "reports": _schema(("id", _L), ("user_id", _L), ("species", _S), ("label", _S), ("window_key", _S),
                       *SNAPSHOT_FIELDS, ("source", _S), ("labeled_at", _TS)),
}

REPORT_COLUMNS = [f.name for f in SCHEMAS["reports"].fields]
SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``{data_dir}/{name}.parquet`` (file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its fixed schema."""
    ensure_conf(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor over the tables of one data folder: ``Tables(spark, d).catches``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
