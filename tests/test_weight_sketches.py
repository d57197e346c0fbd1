"""Merged sketches keep to 1% of the rank, whatever the runs they come from."""

import math

from pyspark.sql import functions as F

from bitecast.operators.weight_sketches import weight_sketches, weight_stats


def test_quartiles_over_many_runs(spark):
    rows = spark.range(60_000).select(
        F.lit("Carp").alias("species"), F.when(F.col("id") % 3 == 0, "corn").otherwise("worm").alias("bait"),
        (F.xxhash64("id") % 5000 + 5000).alias("weight_g")).cache()
    runs = None
    for run in range(5):  # each run ten times the size of the one before
        part = weight_sketches(rows.filter(F.floor(F.log10(F.col("id") + 1)) == run))
        runs = part if runs is None else runs.unionByName(part)
    values = {}
    for r in rows.collect():
        values.setdefault(r.bait, []).append(r.weight_g)
    stats = {r.bait: r for r in weight_stats(runs).collect()}
    assert set(stats) == set(values)
    for bait, weights in values.items():
        weights.sort()
        got = stats[bait]
        assert (got.n, got.max_weight) == (len(weights), weights[-1])
        assert math.isclose(got.mean_weight, sum(weights) / len(weights))
        for q, value in ((0.25, got.q25), (0.5, got.q50), (0.75, got.q75)):
            first = weights.index(value) + 1
            last = first + weights.count(value) - 1
            exact = math.ceil(q * len(weights))
            assert first - 0.01 * len(weights) <= exact <= last + 0.01 * len(weights)
    rows.unpersist()


def test_small_groups_are_exact_and_nulls_left_out(spark):
    rows = spark.createDataFrame([("Carp", "corn", w) for w in (5, 1, 4, 2)] + [("Carp", "corn", None), ("Carp", None, 1),
                                                                               (None, "corn", 1), ("Carp", "", 7)],
                                 "species string, bait string, weight_g long")
    halves = weight_sketches(rows.filter("weight_g > 3")).unionByName(weight_sketches(rows.filter("weight_g <= 3")))
    assert sorted(tuple(r) for r in weight_stats(halves).collect()) == [
        ("Carp", "", 1, 7.0, 7, 7, 7, 7), ("Carp", "corn", 4, 3.0, 1, 2, 4, 5)]
