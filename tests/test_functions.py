"""Column helpers: bait families, weight and date text, calendar and display text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bitecast.functions.bait import bait_family
from bitecast.functions.calendar import hours_since_reset, hours_since_reset_value, week_start
from bitecast.functions.display import kst_short, weight_text

# Names in sizes and colours as anglers write them, and the family each belongs to.
BAIT_CASES = [
    ("Hover Fly #3 017", "hover fly 017"), ("HOVER FLY #9 017", "hover fly 017"), ("Hover Fly2.2-017", "hover fly 017"),
    ("Hover Fly 1124", "hover fly"), ("Ripple Shad m-006", "ripple shad 006"), ("Ripple Shad l-006", "ripple shad 006"),
    ("Ripple Shad - 8 - 15", "ripple shad 15"), ("Glimmer Spoon SP5-025", "glimmer spoon 025"),
    ("Stor Fisk XL12-827 #8", "stor fisk 8"), ("Pilker №1-139 GL", "pilker №1 gl"), ("Pilker №1-55 GL", "pilker №1 gl"),
    ("Pearl Squid 2 CLR-A", "pearl squid clr a"), ("Bloodworm", "bloodworm"), ("보리 반죽 14", "보리 반죽"), ("77", "77"),
    ("Bloodworm; Hover Fly 1124", "bloodworm; hover fly"), ("Hover Fly 2000 ; Bloodworm;", "bloodworm; hover fly"),
]


def test_bait_families(spark):
    df = spark.createDataFrame(BAIT_CASES, "bait string, expected string")
    got = {r["bait"]: r["got"] for r in df.select("bait", bait_family("bait").alias("got")).collect()}
    assert got == dict(BAIT_CASES)


def test_bait_family_passes_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",)], "bait string")
    assert [r[0] for r in df.select(bait_family("bait")).collect()] == [None, ""]


def test_week_boundary(spark):
    rows = [(dt.datetime(2026, 6, 7, 18, 59, 59),), (dt.datetime(2026, 6, 7, 19, 0, 0),),
            (dt.datetime(2026, 6, 13, 0, 0, 0),)]
    got = spark.createDataFrame(rows, "t timestamp").select(
        week_start(F.col("t")).alias("w"), hours_since_reset(F.col("t")).alias("h")).collect()
    assert [r["h"] for r in got] == [168.0, 0.0, 125.0]
    assert got[1]["w"] == dt.datetime(2026, 6, 7, 19, 0)
    assert hours_since_reset_value("2026-06-13T00:00:00+00:00") == 125.0


def test_display_text(spark):
    df = spark.createDataFrame([(28000, dt.datetime(2026, 6, 12, 23, 45)), (25815, None), (265, None)],
                               "w long, t timestamp")
    got = df.select(weight_text(F.col("w")).alias("w"), kst_short(F.col("t")).alias("t")).collect()
    assert [r["w"] for r in got] == ["28.0 kg", "25.815 kg", "265 g"]
    assert [r["t"] for r in got] == ["06-13 08:45", "", ""]
