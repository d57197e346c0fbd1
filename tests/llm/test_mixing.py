import pytest
from pyspark.sql import functions as F

from bitecast.llm.mixing import mixed, raked


def test_marginals_are_reached(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), ("b", "x", 50), ("b", "y", 10), (None, "x", 20)],
                                  "source string, lang string, words long")
    targets = {"source": [("a", 0.5), ("b", 0.3), (None, 0.2)], "lang": [("x", 0.6), ("y", 0.4)]}
    tables = {name: spark.createDataFrame(rows, f"{name} string, target double") for name, rows in targets.items()}
    fitted = raked(cells, tables, rounds=12)
    for name, rows in targets.items():
        assert dict(map(tuple, fitted.groupBy(name).agg(F.sum("weight")).collect())) == pytest.approx(dict(rows), abs=1e-3)


def test_sampling_evens_out_shares(spark):
    rows = [(i, f"text number {i}", "big" if i % 10 else "small", "en") for i in range(6000)]
    rows += [(-1, None, "big", "en"), (-2, " ", "big", "en"), (-3, "null source", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixed(docs, power=0.5)
    assert kept.columns == [*docs.columns, "mix_topic", "mix_probability"]
    count = dict(map(tuple, kept.groupBy("source").count().collect()))
    assert count["small"] / count["big"] == pytest.approx(1 / 3, rel=0.25)  # the root of 1 to 9
    assert not {-1, -2} & {r.doc_id for r in kept.collect()}
    assert sorted(kept.collect()) == sorted(mixed(docs.repartition(7), power=0.5).collect())
    assert mixed(docs.limit(0)).collect() == []


def test_a_stray_row_barely_changes_the_mix(spark):
    rows = [(i, f"text number {i}", "abc"[min(i % 6, 2)], "en" if i % 5 else "de") for i in range(6000)]
    stray = (-1, "word " * 20, "mistyped", "xx")
    before, after = (mixed(spark.createDataFrame(r, "doc_id long, text string, source string, lang string")).collect()
                     for r in (rows, [*rows, stray]))
    assert len(before) == pytest.approx(3000, rel=0.05)
    assert len(after) == pytest.approx(len(before), rel=0.03)
    assert -1 in {r.doc_id for r in after}


def test_size_in_words(spark):
    rows = [(i, f"text number {i}", "ab"[i % 3 == 0], "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert 3 * mixed(docs, size=4500).count() == pytest.approx(4500, rel=0.08)
    assert mixed(docs, size=10**9).count() == 6000


def test_given_shares_and_clashing_names(spark):
    rows = [(i, f"text number {i}", "ab"[i % 4 == 0], "en" if i % 3 else "de", "own", 1.0) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _source string, mix_probability double")
    shares = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, target double")
    kept = mixed(docs, size=6000, targets={"source": shares}).collect()
    assert {r._source for r in kept} == {"own"} and {r.mix_probability for r in kept} != {1.0}
    assert 3 * len(kept) == pytest.approx(6000, rel=0.08)
    assert sum(r.source == "a" for r in kept) / len(kept) == pytest.approx(0.5, abs=0.04)
    only = spark.createDataFrame([("a", 1.0)], "source string, target double")
    assert {r.source for r in mixed(docs, targets={"source": only}).collect()} == {"a"}
