"""Stupid-backoff language model scores of documents, from counts of the corpus itself.

A word pair seen in other documents scores its count over that of its first word; any other
word falls back to its own share of the corpus, times ``BACKOFF``. A document's own pairs
don't count towards its score, so a text unlike the rest of the corpus scores low.

Pair counts are too many for one machine: all pairs are dealt out by hash, counted where
they meet, and each task returns what its pairs add to every document's score. Counts of
single words are too many as well. Those of common words go to every task. Any other word
is taken as seen once at first, and the task that holds its count then corrects the scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.llm.packets import SCHEMA, buckets_for, gathered, packed, unpacked
from bitecast.llm.tables import read, written
from bitecast.llm.words import blocks, mix

BACKOFF = 0.4
COMMON = 1e-6  # words with a larger share have their counts sent to every task; at most a million can
_SUM = np.dtype([("log", np.float64), ("words", np.int64)])
_PAIR = np.dtype([("first", np.uint64), ("second", np.uint64)])  # places of common words, hashes of others
_OPEN = np.dtype([("word", np.uint64), ("times", np.int8)])  # how often to add the logarithm of a word's count
COMMON_PAIRS, SUMS, PAIRS, OPEN, COUNTS = range(5)  # kinds of packets


def _word_counts(batches):
    for batch in batches:
        parts = [np.unique(words.hashes(), return_counts=True) for _, words in blocks(batch.column(0), lower=True)]
        if parts:
            names, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([p[1] for p in parts]), len(names)).astype(np.int64)
            yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(counts)], ["word", "n"])


def _dealt_counts(buckets: int):
    """Deal out the counts of words by their hash."""
    def run(batches):
        for batch in batches:
            word, n = (batch.column(k).to_numpy() for k in (0, 1))
            yield packed(word, n, word % buckets, buckets, COUNTS)
    return run


def _by_word(owners: np.ndarray, words: np.ndarray, times: int, buckets: int) -> pa.RecordBatch:
    values = np.zeros(len(words), _OPEN)
    values["word"], values["times"] = words, times
    return packed(owners, values, words.view(np.int64) % buckets, buckets, OPEN)


def _pairs(common, total: int, buckets: int):
    """Deal out the word pairs, and each document's score without any pair."""
    def run(batches):
        names, logs = common.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, words in blocks(batch.column(1), lower=True):
                n = np.diff(words.first)
                word = words.hashes()
                known, log = np.zeros(len(word), bool), np.zeros(len(word))
                if len(names):
                    at = np.minimum(np.searchsorted(names, word), len(names) - 1)
                    known = names[at] == word
                    log[known] = logs[at[known]]
                    word = np.where(known, at.astype(np.uint64), word)
                own = ids[row:row + len(n)]
                text = np.repeat(np.arange(len(n)), n)
                sums = np.zeros(len(n), _SUM)
                sums["log"], sums["words"] = np.bincount(text, log + np.log(BACKOFF / total), len(n)), n
                yield packed(own, sums, own % buckets, buckets, SUMS)
                opens = np.zeros(len(word), bool)
                opens[words.first[:-1][n > 0]] = True
                alone = np.flatnonzero(opens & ~known)
                yield _by_word(own[text[alone]], word[alone], 1, buckets)
                second = np.flatnonzero(~opens)
                both = known[second - 1] & known[second]
                at = second[both]
                pair = word[at - 1] * np.uint64(len(names)) + word[at]
                yield packed(own[text[at]], pair, (mix(pair) % np.uint64(buckets)).astype(np.int64), buckets, COMMON_PAIRS)
                at = second[~both]
                values = np.zeros(len(at), _PAIR)
                values["first"], values["second"] = word[at - 1], word[at]
                bucket = mix(mix(word[at - 1]) + word[at]) % np.uint64(buckets)
                yield packed(own[text[at]], values, bucket.astype(np.int64), buckets, PAIRS)
    return run


def _elsewhere(owners: np.ndarray, *pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the pairs, and how often other owners have each pair, in that order."""
    order = np.lexsort((owners, *pair))
    if not len(order):
        return order, order
    new = np.ones(len(order), bool)
    new[1:] = np.any([p[order][1:] != p[order][:-1] for p in pair], 0)
    mine = new.copy()
    mine[1:] |= owners[order][1:] != owners[order][:-1]
    count, own = (np.diff(np.flatnonzero(np.append(x, True)))[np.cumsum(x) - 1] for x in (new, mine))
    return order, count - own


def _summed(owners: np.ndarray, logs: np.ndarray, words: np.ndarray | int, buckets: int) -> pa.RecordBatch:
    """One sum for each owner, dealt by owner."""
    ids, at = np.unique(owners, return_inverse=True)
    sums = np.zeros(len(ids), _SUM)
    sums["log"] = np.bincount(at, logs, len(ids))
    sums["words"] = np.bincount(at, np.broadcast_to(words, len(at)), len(ids))
    return packed(ids, sums, ids % buckets, buckets, SUMS)


def _gains(common, total: int, buckets: int):
    """What the pairs of one bucket add to each document, and the words whose counts are still open."""
    def run(table: pa.Table) -> pa.Table:
        names, logs = common.value
        out = table.filter(pc.is_in(table["kind"], pa.array([SUMS, OPEN], pa.int32()))).to_batches()
        owners, pair = unpacked(table, np.uint64, COMMON_PAIRS)
        order, others = _elsewhere(owners, pair)
        seen = order[others > 0]
        first, second = np.divmod(pair[seen], np.uint64(max(1, len(names))))
        gain = np.log(others[others > 0] * (total / BACKOFF)) - logs[first] - logs[second]
        gains = [(owners[seen], gain)]

        owners, pairs = unpacked(table, _PAIR, PAIRS)
        order, others = _elsewhere(owners, pairs["second"], pairs["first"])
        owners, pairs, seen = owners[order], pairs[order], others > 0
        gain = np.log(others[seen] * (total / BACKOFF))
        for word in (pairs["first"][seen], pairs["second"][seen]):
            known = word < len(names)
            gain[known] -= logs[word[known]]
        gains.append((owners[seen], gain))
        for which, word, times in ((seen, pairs["first"], -1), (~seen, pairs["second"], 1)):
            which = which & (word >= len(names))
            out.append(_by_word(owners[which], np.ascontiguousarray(word[which]), times, buckets))

        out.append(_summed(*map(np.concatenate, zip(*gains)), 0, buckets))
        return pa.Table.from_batches(out, out[-1].schema)
    return run


def _closed(buckets: int):
    """Sums of each document, with the counts of the open words of one bucket."""
    def run(table: pa.Table) -> pa.Table:
        owners, sums = unpacked(table, _SUM, SUMS)
        names, n = unpacked(table, np.int64, COUNTS)
        asking, words = unpacked(table, _OPEN, OPEN)
        order = np.argsort(names.view(np.uint64))
        names, n = np.append(names.view(np.uint64)[order], 0), np.append(n[order], 1)
        at = np.searchsorted(names[:-1], words["word"])
        logs = np.where(names[at] == words["word"], np.log(n[at]), 0.0) * words["times"]  # others are seen once
        return pa.Table.from_batches([_summed(np.append(owners, asking), np.append(sums["log"], logs),
                                              np.append(sums["words"], np.zeros(len(asking), np.int64)), buckets)])
    return run


def _totals(table: pa.Table) -> pa.Table:
    owners, sums = unpacked(table, _SUM, SUMS)
    ids, at = np.unique(owners, return_inverse=True)
    return pa.table({"doc_id": pa.array(ids, pa.int64()),
                     "n_words": pa.array(np.bincount(at, sums["words"], len(ids)).astype(np.int64)),
                     "log_score": pa.array(np.bincount(at, sums["log"], len(ids)))})


def scored(docs: DataFrame) -> DataFrame:
    """Score every document: ``doc_id, n_words, log_score, mean_log_score``.

    ``log_score`` sums the natural logarithms of the word scores; the mean is null for a
    text without words. A null text counts as empty. Rows with a null id are left out, and
    rows that share an id are scored as one document.
    """
    spark = docs.sparkSession
    own = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = written(own.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word")
                     .agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    known = counts.where(F.col("n") > COMMON * total).toArrow()
    names, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
    order = np.argsort(names)
    common = spark.sparkContext.broadcast((names[order], np.log(n[order])))
    buckets = buckets_for(own, "text", megabytes=32)
    rest = counts.where((F.col("n") <= COMMON * total) & (F.col("n") > 1)).mapInArrow(_dealt_counts(buckets), SCHEMA)
    pairs = own.mapInArrow(_pairs(common, total, buckets), SCHEMA)
    gains = gathered(pairs, buckets).applyInArrow(_gains(common, total, buckets), SCHEMA)
    sums = gathered(gathered(gains.union(rest), buckets).applyInArrow(_closed(buckets), SCHEMA), buckets).applyInArrow(
        _totals, "doc_id long, n_words long, log_score double")
    return sums.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_scores(spark, data_dir: str) -> DataFrame:
    """Language model scores of all documents."""
    return scored(read(spark, data_dir, "documents"))
