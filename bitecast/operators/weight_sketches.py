"""Weight distributions per species and bait as quantile sketches that merge.

Each run of the archive adds one sketch per species and bait. The distribution over all runs
is the merge of their sketches, so archived rows are read once, when they are added. A sketch keeps every weight of
a small group; in larger ones a quantile's rank is off by well under 1% of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SIZE = 2048  # weights a sketch keeps per level: a rank error of about 0.1%


def weight_sketches(archive: DataFrame) -> DataFrame:
    """Count, sum, maximum and sketch of the weights per species and raw bait; rows with a null are left out."""
    rows = archive.filter("species IS NOT NULL AND bait IS NOT NULL AND weight_g IS NOT NULL")
    return rows.groupBy("species", "bait").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight_g").alias("w_sum"), F.max("weight_g").alias("w_max"),
        F.kll_sketch_agg_bigint("weight_g", _SIZE).alias("sketch"))


def weight_stats(sketches: DataFrame) -> DataFrame:
    """Count, mean, quartiles and maximum per species and raw bait, from the sketches of any number of runs."""
    merged = sketches.groupBy("species", "bait").agg(
        F.sum("n").alias("n"), F.sum("w_sum").alias("w_sum"), F.max("w_max").alias("max_weight"),
        F.kll_merge_agg_bigint("sketch", _SIZE).alias("sketch"))
    quartiles = F.kll_sketch_get_quantile_bigint("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return merged.withColumn("q", quartiles).select(
        "species", "bait", "n", (F.col("w_sum") / F.col("n")).alias("mean_weight"), F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max_weight")
