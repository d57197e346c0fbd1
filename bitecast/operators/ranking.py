"""Ranks over a whole table without funnelling it through one task.

``Window.orderBy`` without ``partitionBy`` sorts everything in one partition.
``global_rank`` instead range-partitions on the order, numbers rows inside each
partition, and adds the row counts of the partitions before it.  Only one
number per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None,
                ) -> DataFrame:
    """Add a 1-based ``name`` column following ``order``, which must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.persist()
    sizes = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, size in sizes:
        offsets.append((pid, running))
        running += size
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local = Window.partitionBy("_pid").orderBy(*order)
    return (ranged.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(off_df), "_pid", "left")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with positions 1..k (per-partition top-k, then merge)."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(w).cast("int"))
