import random

import numpy as np

from bitecast.llm import decontaminate
from bitecast.llm.decontaminate import find_items, without_items

from helpers import documents

VOCABULARY = [f"w{i}" for i in range(2000)]


def made_up(spark):
    """Items, and documents that hold them whole, edited, or only in part."""
    rng = random.Random(2)
    items = [(i, rng.choices(VOCABULARY, k=rng.randint(12, 60))) for i in range(60)]
    docs, expected = [], set()
    for i, item in items:
        around = [rng.choices(VOCABULARY, k=rng.randint(0, 80)) for _ in range(2)]
        edited = list(item)
        if i % 3 == 1 and len(item) >= 54:
            edited[len(item) // 2] = "changed"  # 5 of 50 shingles differ on either side
        if i % 3 == 2:
            edited = item[:len(item) // 2]  # half an item is no match
        docs.append((i, " ".join(around[0] + edited + around[1]).upper()))
        if i % 3 != 2:
            expected.add((i, i))
    docs += [(100 + i, " ".join(rng.choices(VOCABULARY, k=300))) for i in range(20)]
    docs += [(200, None), (201, ""), (202, "w1 w2"), (203, " ".join(items[0][1]) + " x " + " ".join(items[1][1]))]
    expected |= {(203, 0), (203, 1)}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(900, None), (901, "\n")],
                                  "item_id long, text string")
    return documents(spark, docs), table, expected


def test_finds_items_and_nothing_else(spark, monkeypatch):
    docs, items, expected = made_up(spark)
    assert {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()} == expected
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 25)
    assert {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()} == expected
    kept = without_items(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in expected}


def test_empty_tables(spark):
    docs, items, _ = made_up(spark)
    assert find_items(docs, items.limit(0)).collect() == []
    assert find_items(docs.limit(0), items).collect() == []
    assert without_items(docs, items.where("item_id >= 900")).count() == docs.count()


def test_multi_index_equals_comparing_all():
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices(VOCABULARY, k=20))) for i in range(50)]
    index = decontaminate.Index(items, 5, 80)
    random_bits = np.random.default_rng(0).integers(0, 1 << 62, 300).astype(np.uint64)
    flips = np.array([sum(1 << b for b in rng.sample(range(64), rng.randint(0, 30))) for _ in range(300)], np.uint64)
    prints = np.concatenate((random_bits, index.prints[np.arange(300) % 50] ^ flips))
    brute = {(w, i) for w in range(600) for i in range(50)
             if int(prints[w] ^ index.prints[i]).bit_count() <= decontaminate.RADIUS}
    assert {(w, i) for _, w, i in index.near(prints, 16)} == brute


def test_items_shorter_than_a_shingle(spark):
    items = spark.createDataFrame([(1, "one two three four"), (2, "nine ten"), (3, "six")], "item_id long, text string")
    docs = documents(spark, ["zero One two three FOUR five", "one two three", "ten nine", "nine ten", "", None])
    assert {tuple(r) for r in find_items(docs, items).collect()} == {(0, 1, 1, 4, 1.0), (3, 2, 0, 2, 1.0)}
    assert {r.doc_id for r in without_items(docs, items).collect()} == {1, 2, 4, 5}


def test_fingerprints_miss_few_similar_windows():
    """Edited copies that are just similar enough must lie within the radius."""
    rng = random.Random(7)
    found = total = 0
    for turn in range(200):
        item = rng.choices(VOCABULARY, k=rng.randint(50, 56))
        edited = list(item)
        edited[rng.randint(10, 40)] = "changed"  # five shingles on either side
        index = decontaminate.Index([(turn, " ".join(item))], 5, 80)
        copy = decontaminate.Index([(0, " ".join(edited))], 5, 80)
        if 100 * decontaminate.weighted_jaccard(copy.sets[0], index.sets[0]) >= 80:
            total += 1
            found += bool(index.near(copy.prints, int(index.lengths[0])))
    assert total >= 150 and found >= 0.9 * total
