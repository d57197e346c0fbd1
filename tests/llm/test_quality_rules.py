import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bitecast.llm import quality_rules
from bitecast.llm.quality_rules import COUNTS, judged, learn_rules, rules_for, with_statistics

from helpers import WORD, documents


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_statistics_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n", " a\x0bb\x0cc ", "a", "a b c", "a a a", "a a a a", "a b c a b c", "x y\nx y\n x y\n\n",
             "é😀 #*$ <b>|%&", "a b c d", "a b c d a b c", "\r\nline\r\nline\r\n"]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 60))) for _ in range(60)]
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in with_statistics(documents(spark, texts)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}


def test_rules_find_junk_and_spare_the_rest(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    learning, held = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    rules = rules_for(docs, labels.where(learning))
    verdicts = judged(docs, rules).where("NOT base_failed").join(labels.where(held), "doc_id")
    count = {(r.quality, r.kept): r["count"] for r in verdicts.groupBy("quality", "kept").count().collect()}
    assert count.get((1, False), 0) <= 0.02 * count[1, True]
    assert count.get((0, False), 0) >= count.get((0, True), 0)


def test_odd_labels(spark):
    docs = documents(spark, ["word " * 60, " ".join(map(str, range(80)))])
    labels = spark.createDataFrame([(0, None), (None, 1), (1, 1), (7, 0)], "doc_id long, quality int")
    assert rules_for(docs, labels) == []
    assert {r.doc_id: r.kept for r in judged(docs, []).collect()} == {0: False, 1: True}
    empty = with_statistics(docs.limit(0)).withColumn("poor", F.lit(True))
    assert learn_rules(empty) == []
    assert quality_rules.judged(docs.limit(0), []).collect() == []


def test_clashing_names(spark):
    docs = documents(spark, ["short", " ".join(map(str, range(80)))]).withColumns(
        {c: F.lit("own") for c in ("n_words", "kept", "_words", "base_failed")})
    assert {r.doc_id: (r.n_words, r.kept) for r in judged(docs, []).collect()} == {0: (1, False), 1: (80, True)}
    kept = quality_rules.accepted(docs, [])
    assert kept.columns == docs.columns and kept.collect() == docs.where("doc_id = 1").collect()
