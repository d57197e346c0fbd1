"""Exact search for the best matches of many query vectors at once.

The scores of all pairs are too many to sort, so the k-th highest score of each query is
located first. Every round counts the scores of all candidates in one histogram per query
and goes on inside the interval that holds the k-th score. When that score is known, a last
pass keeps the pairs that reach it.

Vectors are packed into blocks. A block of queries meets a block of candidates in one matrix
product, and only counts leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitecast.llm.tables import read, written

QUERIES, CANDIDATES = 1024, 2048  # vectors in a block
BITS = 10  # bits of the score that a round settles
_BLOCK = "block long, ids binary, vectors binary, kind string, largest double, total double"


def _record(columns: list, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def packed(vectors: DataFrame, rows: int, scale: float) -> DataFrame:
    """Blocks of up to ``rows`` vectors, in order of id, with components ``floor(scale * x)``.

    ``vectors`` has ``vec_id`` and ``vector``. Rows where either is null, or where a component
    is null or not finite, are left out. Shorter vectors are filled up with zeros.
    """
    own = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x * scale) < float("inf"), F.lit(False))))

    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                ids, lists = part.column(0).to_numpy(), part.column(1)
                sizes = lists.value_lengths().to_numpy()
                dense = np.zeros((len(ids), sizes.max()))
                dense[np.arange(dense.shape[1]) < sizes[:, None]] = np.floor(lists.flatten().to_numpy() * scale)
                order = np.argsort(ids, kind="stable")
                size = np.abs(dense)
                largest, total = size.max(initial=0.0), size.sum(1).max()
                kind = "f4" if largest < 1 << 24 else "f8"  # the smallest type that holds every component exactly
                yield _record([[0], [ids[order].tobytes()], [dense[order].astype(kind).tobytes()], [kind], [largest], [total]],
                              _BLOCK)

    return own.mapInArrow(run, _BLOCK).withColumn("block", F.monotonically_increasing_id())


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of integer vectors, exact; what exceeds 64 bits stays at their limit."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    total, largest = np.abs(left).sum(1, dtype=float), np.abs(right).max(1, initial=0).astype(float)
    bound = total.max() * largest.max()
    kind = np.float32 if bound < 1 << 24 else np.float64  # sums below the bound are exact in this type
    with np.errstate(over="ignore", invalid="ignore"):
        scores = left.astype(kind, copy=False) @ right.astype(kind, copy=False).T
    if bound < 1 << 53:
        return scores.astype(np.int64)
    large = np.multiply.outer(total, largest) >= 1 << 53
    out = np.where(large, 0, scores).astype(np.int64)
    for i, j in np.argwhere(large):
        exact = sum(int(a) * int(b) for a, b in zip(left[i], right[j]))
        out[i, j] = min(max(exact, -(1 << 63)), (1 << 63) - 1)
    return out


def _pairs(batches):
    """For every query block and candidate block of the input: the queries' state, both ids, and their scores.

    ``own`` marks the pairs of equal ids as places in the scores.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            x = {name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns)}
            ids, others = (np.frombuffer(x[c], np.int64) for c in ("ids", "c_ids"))
            queries, vectors = (np.frombuffer(x[data], x[kind]).reshape(len(n), -1)
                                for data, kind, n in (("vectors", "kind", ids), ("c_vectors", "c_kind", others)))
            low, need = np.zeros((2, len(ids)), np.int64)
            low[x["at"]], need[x["at"]] = x["low"], x["need"]
            shared = np.flatnonzero(np.isin(others, ids))
            own = np.nonzero(others[shared, None] == ids)
            yield x["block"], ids, others, low, need, products(vectors, queries), (shared[own[0]], own[1])


def _counted(shift: int, bits: int):
    """Histograms of the scores from ``low`` on, in ``2 ** bits`` intervals of ``2 ** shift``.

    Intervals below the one that holds a block's own k-th score can't hold the k-th of all, and are left out.
    """
    def run(batches):
        for block, ids, _, low, need, scores, own in _pairs(batches):
            place = (scores - low).view(np.uint64) >> np.uint64(shift)  # scores below low wrap to large values
            place[own] = 1 << bits
            inside = place < 1 << bits
            place += np.arange(len(ids), dtype=np.uint64) << np.uint64(bits)
            counts = np.bincount(place[inside].astype(np.int64), minlength=len(ids) << bits).reshape(len(ids), -1)
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            at, part = np.nonzero((counts > 0) & (above < need[:, None]))
            yield _record([np.full(len(at), block), at, need[at], low[at] + (part << shift), counts[at, part]], _COUNT)
    return run


_COUNT = "block long, at int, need long, low long, n long"
_MATCH = "block long, at int, query_id long, vec_id long, score long"


def _reached(batches):
    """Pairs above the k-th score, and of those equal to it as many as are needed, by ascending id."""
    for block, ids, others, low, need, scores, own in _pairs(batches):
        equal, above = scores == low, (scores > low) & (need > 0)
        equal[own] = above[own] = False
        row, at = np.nonzero(above | equal & (np.cumsum(equal, 0) <= need))
        yield _record([np.full(len(at), block), at, ids[at], others[row], scores[row, at]], _MATCH)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors of another id.

    Both tables have ``vec_id`` and ``vector``, other columns are ignored. Returns ``query_id, rank, vec_id, score``, ranks
    from 1, equal scores by ascending ``vec_id``; all matches where there are fewer than ``k``.
    Components count as ``floor(scale * x)``. A vector that is null, has no id, or has a
    component that is null or not finite takes no part; a shorter one counts as filled up
    with zeros. Repeated ids are rows of their own, as matches and as queries.
    """
    candidates = written(packed(vectors, CANDIDATES, scale), "candidates")
    chosen = written(queries.select("vec_id", "vector"), "queries")
    parts = max(1, -(-chosen.count() // QUERIES))
    asked = written(packed(chosen.repartition(parts), QUERIES, scale), "query-blocks")
    bound = (candidates.agg(F.max("total")).first()[0] or 0.0) * (asked.agg(F.max("largest")).first()[0] or 0.0)
    bits = min(63, int(min(bound, 2.0 ** 63)).bit_length())
    others = candidates.select(*(F.col(c).alias(f"c_{c}") for c in ("ids", "vectors", "kind")))
    places = F.sequence(F.lit(0), (F.octet_length("ids") / 8 - 1).cast("int"))
    state = asked.select("block", places.alias("at"), F.transform(places, lambda _: F.lit(-(1 << bits))).alias("low"),
                         F.transform(places, lambda _: F.lit(k).cast("long")).alias("need"))

    def met(state: DataFrame) -> DataFrame:
        """Every block of queries beside every block of candidates: the stated queries against all rows."""
        return asked.select("block", "ids", "vectors", "kind").join(state, "block").crossJoin(others)

    shift = bits + 1
    while shift:
        bits = min(shift, BITS)
        shift -= bits
        query = ["block", "at", "need"]
        counts = met(state).mapInArrow(_counted(shift, bits), _COUNT).groupBy(*query, "low").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy(*query).orderBy(F.desc("low"))) - F.col("n")
        held = (counts.withColumn("above", above).where("above < need").groupBy(*query)
                .agg(F.min("low").alias("low"), F.max("above").alias("above")))
        states = F.array_sort(F.collect_list(F.struct("at", "low", (F.col("need") - F.col("above")).alias("need"))))
        state = written(held.groupBy("block").agg(states.alias("s")).select("block", "s.at", "s.low", "s.need"), "kth-scores")
    order = Window.partitionBy("block", "at").orderBy(F.desc("score"), "vec_id")
    return (met(state).mapInArrow(_reached, _MATCH).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
