import math
import random

import pytest

from bitecast.llm import vector_search
from bitecast.llm.vector_search import top_matches

SCHEMA = "vec_id long, vector array<float>, score int, low string"


def brute(rows, queries, k, scale=256.0):
    """Every pair with Python's integers."""
    def usable(rows):
        return [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows
                if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable(queries):
        scores = sorted((-min(max(sum(x * y for x, y in zip(a, b)), -2 ** 63), 2 ** 63 - 1), i) for i, b in usable(rows) if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_up(seed, rows, width=6, values=None):
    rng = random.Random(seed)
    pick = (lambda: rng.choice(values)) if values else (lambda: rng.uniform(-1, 1))
    return [(i, [float(pick()) for _ in range(width)], 1, "x") for i in range(rows)]


@pytest.mark.parametrize("rows", [
    made_up(1, 300),
    made_up(2, 200, 3, [0, 0.25, 0.5]),  # very many equal scores
    made_up(3, 60, 2, [1e30, -1e30, 2.0 ** 21, 1.0]),  # beyond what a double and 64 bits hold
    made_up(4, 3),
    [(i, [0.5, 0.5], 1, "x") for i in range(90)],  # one vector only
])
def test_equals_comparing_all(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 16)
    monkeypatch.setattr(vector_search, "CANDIDATES", 32)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    rows = [tuple(r) for r in table.collect()]  # as floats
    queries = [r for r in rows if r[0] % 4 == 0]
    got = sorted(tuple(r) for r in top_matches(table, table.where("vec_id % 4 = 0")).collect())
    assert got == brute(rows, queries, 5)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5]), (None, [1.0, 1.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (5, []), (6, [0.5]), (7, [0.25, 0.25, 9.0]), (7, [0.25, 0.25, 9.0]), (8, [-1.0, 0.0])]
    rows = [(*r, 0, "x") for r in rows]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in top_matches(table, table).collect()) == brute(rows, rows, 5)
    assert top_matches(table, table.limit(0)).collect() == []
    assert top_matches(table.limit(0), table).collect() == []
    assert top_matches(table, table).columns == ["query_id", "rank", "vec_id", "score"]


def test_stored_embeddings(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = sorted(tuple(r) for r in vector_search.nearest_vectors(spark, sf001).collect())
    assert got == brute(rows, [r for r in rows if r[0] % 50 == 0], 5)
