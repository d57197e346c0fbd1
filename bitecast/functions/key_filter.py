"""Bloom filters over column values, built and asked with Spark's bitmap functions.

A filter is a table of slices with 32,768 bits each. A value's hashes name its slice and twelve
bits in it. Filters with the same number of slices merge by OR. A filter never misses a value
that it holds; about one other in a million passes while slices hold ``KEYS_PER_SLICE`` values, and
more do beyond that, so what passes needs an exact check. So few must pass because a whole group
counts as found once a single one of many values does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_SLICE = 1000
_BITS = 32768


def _place(columns: list[str], slices: int) -> tuple[Column, Column]:
    """The slice of a value and its bits there, four from each of three hashes."""
    bits = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 15 * i).bitwiseAND(F.lit(_BITS - 1))
            for seed in range(3) for i in range(4)]
    return F.pmod(F.xxhash64(*columns), F.lit(slices)).cast("int"), F.array(*bits)


def build(values: DataFrame, columns: list[str], slices: int, by: str) -> DataFrame:
    """One filter over ``columns`` for each value of ``by``: (by, slice, bits)."""
    slice_no, bits = _place(columns, slices)
    return values.select(by, slice_no.alias("slice"), F.explode(bits).alias("bit")).groupBy(by, "slice").agg(
        F.bitmap_construct_agg("bit").alias("bits"))


def groups_with(filters: DataFrame, values: DataFrame, columns: list[str], slices: int, by: str) -> DataFrame:
    """The values of ``by`` whose filter may hold at least one of ``values``."""
    slice_no, bits = _place(columns, slices)
    merged = filters.groupBy(by, "slice").agg(F.bitmap_or_agg("bits").alias("bits"))
    asked = values.select(slice_no.alias("slice"), bits.alias("wanted")).distinct()

    def is_set(bit: Column) -> Column:
        byte = F.substring(F.col("bits"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1

    return asked.join(merged, "slice").filter(F.forall("wanted", is_set)).select(by).distinct()
