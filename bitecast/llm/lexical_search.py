"""Ranked search for documents that share words with given items.

The score of a document depends only on how often it holds each of the items' terms and on
its length. Documents that agree in both form a class, however many there are. Each document
is reduced to a bag of those terms, equal bags are brought together by their hash, and every
class is scored once. The best classes are then expanded into documents by ascending id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitecast.llm.tables import read, written
from bitecast.llm.words import blocks

PART_BYTES = 16 << 20  # of items searched in one pass, which bounds what is sent to the executors
SCORES = 1 << 21  # held at a time by a task
LETTERS = np.ones(256, bool)  # ASCII letters and digits, and everything beyond ASCII
LETTERS[:128] = [chr(c).isalnum() for c in range(128)]
_PAIR = np.dtype([("term", "<u4"), ("times", "<u4")])


def item_terms(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """The hashes of all terms of some items in order, and who holds them.

    The holders of term ``t`` are ``item[begin[t]:begin[t + 1]]``, ``times`` says how often each has it.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for row, words in blocks(pa.array(texts, pa.string()), lower=True, letters=LETTERS):
        found.append((words.hashes(), row + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))))
    hashes, owner = (np.concatenate(x) for x in zip(*found))
    known, term = np.unique(hashes, return_inverse=True)
    pairs, times = np.unique(term * len(texts) + owner, return_counts=True)
    term, item = np.divmod(pairs, max(1, len(texts)))
    return known, np.searchsorted(term, np.arange(len(known) + 1)), item, times


def bags(docs: DataFrame, known) -> DataFrame:
    """``doc_id``, the number ``n`` of terms, and the ``bag``: which of the terms ``known`` to the executors a text
    holds, and how often, in order.

    A null text has no terms.
    """
    def run(batches):
        for batch in batches:
            for row, words in blocks(batch.column(1), lower=True, letters=LETTERS):
                sizes = np.diff(words.first)
                hashes, terms = words.hashes(), np.frombuffer(known.value, np.uint64)
                at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
                hit = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
                owner = np.repeat(np.arange(len(sizes)), sizes)[hit]
                pairs, times = np.unique(owner * len(terms) + at[hit], return_counts=True)
                owner, term = np.divmod(pairs, max(1, len(terms)))
                bag = np.empty(len(pairs), _PAIR)
                bag["term"], bag["times"] = term, times
                edges = np.searchsorted(owner, np.arange(len(sizes) + 1)) * _PAIR.itemsize
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes),
                                                        [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(bag.tobytes())])
                yield pa.record_batch([batch.column(0).slice(row, len(sizes)), pa.array(sizes), data.cast(pa.binary())],
                                      ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n long, bag binary")


def term_counts(found: DataFrame) -> dict[int, int]:
    """In how many bags each term occurs."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch.column(0).to_pylist()), _PAIR)["term"]
            counts = np.bincount(terms, minlength=len(total))
            counts[:len(total)] += total
            total = counts
        term = np.flatnonzero(total)
        yield pa.record_batch([pa.array(term), pa.array(total[term])], ["term", "n"])

    counts = found.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, counts.collect()))  # one row for each term of the items


def classes(found: DataFrame, k: int) -> DataFrame:
    """One row for each ``bag`` and length ``m``, with its ``k`` smallest ids in ascending order.

    The hash deals the bags out and sorts them; the bag itself tells apart those that share one. A
    partition passes on ``k`` members of a class at most.
    """
    same = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    return (found.withColumn("hash", F.xxhash64("bag", "m")).withColumn("place", place).where(F.col("place") <= k)
            .groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("ids")).drop("hash"))


def _best(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best classes of each item: highest score, then smallest id."""
    order = np.lexsort((first, -score, item))
    begin = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - begin < k]


def scored(grouped: DataFrame, shared, k: int) -> DataFrame:
    """``item, item_id, score, ids`` of the classes that may hold one of an item's ``k`` best documents.

    ``shared`` has the items on the executors: their ids, terms and the weights of these. A class
    that ``k`` others of its batch precede holds no such document, and is left out.
    """
    def run(batches):
        names, begin, holder, held, weight = shared.value
        step = max(1, SCORES // len(names))
        for part in (batch.slice(i, step) for batch in batches for i in range(0, batch.num_rows, step)):
            texts, m, ids = part.column(0).to_pylist(), part.column(1).to_numpy(), part.column(2)
            pairs = np.frombuffer(b"".join(texts), _PAIR)
            row = np.repeat(np.arange(len(texts)), [len(t) // _PAIR.itemsize for t in texts])
            term, times = pairs["term"].astype(np.int64), pairs["times"].astype(np.int64)
            value = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * m[row]))
            holders = begin[term + 1] - begin[term]
            at = np.repeat(begin[term] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
            scores = np.zeros(len(texts) * len(names), np.int64)
            np.add.at(scores, np.repeat(row, holders) * len(names) + holder[at], np.repeat(value, holders) * held[at])
            found = np.flatnonzero(scores > 0)
            row, item = np.divmod(found, len(names))
            top = _best(item, scores[found], pc.list_element(ids, 0).to_numpy()[row], k)
            yield pa.record_batch([pa.array(item[top]), pa.array([names[i] for i in item[top]], pa.int64()),
                                   pa.array(scores[found][top]), ids.take(pa.array(row[top]))],
                                  ["item", "item_id", "score", "ids"])

    return grouped.select("bag", "m", "ids").mapInArrow(run, "item long, item_id long, score long, ids array<long>")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item, or all that share a term with weight.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns ``item_id, rank,
    doc_id, score``, ranks from 1, equal scores by ascending id. A null text has no terms. A
    document without an id counts in the statistics only; rows that repeat an id are documents,
    or items, of their own. Items are searched in parts of about ``PART_BYTES``.
    """
    spark = docs.sparkSession
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        known, *holders = item_terms([r.text for r in rows])
        if not len(known):
            continue
        found = written(bags(docs, spark.sparkContext.broadcast(known.tobytes())), "bags")
        n_docs, n_terms = found.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        weights = np.zeros(len(known), np.int64)
        for term, n in term_counts(found).items():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        length = F.expr(f"75 + (cast(n AS decimal(19)) * {25 * n_docs}) div {max(1, n_terms or 0)}").alias("m")
        grouped = classes(found.where("doc_id IS NOT NULL AND octet_length(bag) > 0").select("doc_id", length, "bag"), k)
        shared = spark.sparkContext.broadcast(([r.item_id for r in rows], *holders, weights))
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        out = out.unionByName(scored(grouped, shared, k).select("item", "item_id", "score", F.explode("ids").alias("doc_id"))
                              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("item"))
    return out


def similar_documents(spark, data_dir: str) -> DataFrame:
    """The twenty documents that score highest for each benchmark item."""
    return best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
