import random

import numpy as np
import pytest

from bitecast.llm import jaccard_join
from bitecast.llm.components import connected_components

from helpers import WORD, documents, lower_ascii


def brute_force(rows, size, percent):
    """(id, set size, smallest linked id) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = WORD.findall(lower_ascii(text))
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for (i, _), g in zip(rows, group):
        low[g] = min(i, low.get(g, i))
    return sorted((i, len(s), low[g]) for (i, _), s, g in zip(rows, sets, group))


def made_up_texts():
    """Random texts with exact copies, chains of near copies and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n", "one", "ONE", "one two three", "One Two\tThree", "a b c d", "a b c e"]
    for n in (6, 12, 40, 90, 200):
        for _ in range(4):
            words = rng.choices(vocabulary, k=n)
            texts.append(" ".join(words))
            for _ in range(12):  # each copy is edited again, so similar texts form chains
                words = list(words)
                for _ in range(rng.randint(0, max(1, n // 60))):
                    words[rng.randrange(n)] = rng.choice(vocabulary)
                texts.append("  ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=60))  # shared by texts that are not similar
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=rng.randint(3, 80))) for _ in range(40)]
    longer = rng.choices(vocabulary, k=18)  # short texts that only differ by words at the end
    texts += [" ".join(longer[:n]) for n in range(2, 19)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 75)])
def test_equals_all_pairs(spark, size, percent):
    docs = documents(spark, made_up_texts(), 10)
    got = jaccard_join.similar_groups(docs, size=size, percent=percent).collect()
    assert sorted(map(tuple, got)) == brute_force([(r.doc_id, r.text) for r in docs.collect()], size, percent)


def test_large_clusters_are_searched_in_blocks(spark, monkeypatch):
    docs = documents(spark, made_up_texts())
    whole = sorted(map(tuple, jaccard_join.similar_groups(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    assert sorted(map(tuple, jaccard_join.similar_groups(docs).collect())) == whole


def test_common_passages_do_not_hold_large_clusters_together(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    rng = np.random.default_rng(4)
    common = rng.integers(0, 1 << 62, 70)
    sets = [np.concatenate((common, rng.integers(0, 1 << 62, 30))) for _ in range(20)]
    sets.append(np.concatenate((sets[0][:-5], rng.integers(0, 1 << 62, 5))))  # nearly the first one
    rows = spark.createDataFrame([(i, bytearray(np.sort(s).tobytes())) for i, s in enumerate(sets)], "print long, ngrams binary")
    one = rows.selectExpr("print node", "0L component")
    assert {tuple(r) for r in jaccard_join._split(one, rows, 85).select("node", "component").collect()} == {(0, 0), (20, 0)}
    small = one.where("node < 4")
    assert jaccard_join._split(small, rows, 85).count() == 4


def test_filter_has_the_bit_of_every_fingerprint(spark):
    prints = [5, -1, 1 << 40, (1 << 26) - 1, 1 << 21, 33]
    bits = jaccard_join._filter(spark.createDataFrame([(p,) for p in prints], "print long"))
    places = {p & (jaccard_join.FILTER_BITS - 1) for p in prints}
    assert set(np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")).tolist()) == places


def test_odd_rows(spark):
    docs = documents(spark, [(3, "a b c d e"), (3, "x y z u v"), (None, "a b c d e"), (None, "q"), (9, "x y z u v")])
    got = {tuple(r) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {(3, 2, 3), (None, 2, 3), (None, 1, None), (9, 2, 3)}
    assert jaccard_join.similar_groups(docs.limit(0)).collect() == []


def test_search_equals_pairs():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, 30).astype(np.uint64)) for _ in range(150)]
    links = jaccard_join.linked(sets, 75)
    for a, b in links:
        both = len(np.intersect1d(sets[a], sets[b]))
        assert 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both)
    groups = list(range(150))
    for a, b in links:
        groups = [groups[a] if g == groups[b] else g for g in groups]
    for a in range(150):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                assert groups[a] == groups[b]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (None, 3), (7, 7)], "a long, b long")
    got = dict(map(tuple, connected_components(edges).collect()))
    assert got == {i: 1 for i in range(1, 31)} | {50: 40, 40: 40}
