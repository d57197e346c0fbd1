"""Reading input tables and writing intermediate ones to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from bitecast.session import checkpoint_dir
from bitecast.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, never used before."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: later steps, and tasks repeated after an executor is lost, read
    the files instead of computing the rows again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared(spark: SparkSession, value) -> Broadcast:
    """Broadcast a value together with the code of its class; ``pickle.loads`` of it gives the value back.

    Executors need no installed copy of the package.
    """
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name
