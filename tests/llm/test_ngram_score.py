import math
import random
from collections import Counter

import pytest

from bitecast.llm import ngram_score
from bitecast.llm.ngram_score import BACKOFF, scored

from helpers import WORD, documents, lower_ascii


def brute_force(rows):
    words = {i: WORD.findall(lower_ascii(t)) for i, t in rows}
    single = Counter(w for own in words.values() for w in own)
    pairs = {i: Counter(zip(own, own[1:])) for i, own in words.items()}
    both = Counter(p for own in words.values() for p in zip(own, own[1:]))
    total = sum(single.values())
    out = {}
    for i, own in words.items():
        score = 0.0
        for k, w in enumerate(own):
            others = both[own[k - 1], w] - pairs[i][own[k - 1], w] if k else 0
            score += math.log(others / single[own[k - 1]] if others else BACKOFF * single[w] / total)
        out[i] = (len(own), score)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("a b c d e f g h".split(), k=rng.randint(1, 30))) for _ in range(60)]
    rows = list(enumerate(texts + [None, "", "alone", texts[0], "A b A b A b"]))
    expected = brute_force(rows)
    got = {r.doc_id: r for r in scored(documents(spark, rows + [(None, "a b")][:0]).repartition(4)).collect()}
    assert set(got) == set(expected)
    for i, (n, score) in expected.items():
        assert got[i].n_words == n
        assert got[i].log_score == pytest.approx(score, abs=0.001 * max(1, n))
        assert (got[i].mean_log_score is None) == (n == 0)


def test_rare_words_of_a_large_corpus(spark):
    rng = random.Random(2)
    rare = [f"w{k}" for k in range(150_000)]
    rows = [(i, " ".join(rng.choice(rare) if rng.random() < 0.25 else f"c{int(300 * rng.random() ** 3)}" for _ in range(400)))
            for i in range(2900)]
    rows += [(i + 2900, " ".join(text.split()[:200])) for i, text in rows[:300]]  # so that rare words have pairs seen elsewhere
    expected = brute_force(rows)
    assert sum(n for n, _ in expected.values()) > 1_100_000
    got = {r.doc_id: (r.n_words, r.log_score) for r in scored(documents(spark, rows).repartition(8)).collect()}
    assert set(got) == set(expected)
    for i, (n, score) in expected.items():
        assert got[i] == (n, pytest.approx(score, abs=1e-6 * n))


@pytest.mark.parametrize("share", [0.05, 0.15, 1.0])
def test_scores_do_not_depend_on_what_is_common(spark, monkeypatch, share):
    monkeypatch.setattr(ngram_score, "COMMON", share)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(0, 30)))) for i in range(60)]
    got = {r.doc_id: r.log_score for r in scored(documents(spark, rows)).collect()}
    assert got == {i: pytest.approx(score, abs=1e-6) for i, (_, score) in brute_force(rows).items()}


def test_odd_rows(spark):
    assert [r.doc_id for r in scored(documents(spark, [(None, "a b"), (4, "a b")])).collect()] == [4]
    assert scored(documents(spark, ["x"]).limit(0)).collect() == []


def test_unusual_text_scores_low(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    strange = spark.createDataFrame([(-1, "zq xv jj kk zz yy ww vv")], "doc_id long, text string")
    scores = {r.doc_id: r.mean_log_score for r in ngram_score.scored(docs.union(strange)).collect()}
    assert scores[-1] < sorted(scores.values())[len(scores) // 4]
