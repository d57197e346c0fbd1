"""Removal of passages that repeat across documents.

Every run of ``size`` words of every text gets a Rabin-Karp hash. The hashes are dealt
out over the cluster by value, so that all places of a run meet in one task, which says
to each document which of its runs also start in a document with a smaller id. Runs that
overlap or touch merge into maximal intervals, and their words go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.llm.packets import SCHEMA, buckets_for, gathered, packed, unpacked
from bitecast.llm.tables import read
from bitecast.llm.words import blocks


def _dealt(size: int, buckets: int):
    """Deal the runs of each block of texts out by hash (kind 0).

    Of places with equal runs in one block only the smallest id goes out; the others
    are known to repeat and travel as answers (kind 1). A run that very many documents
    hold thus costs its task a row per block, not per document.
    """
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, words in blocks(batch.column(1)):
                hashes, begin = words.windows(size)
                if not len(hashes):
                    continue
                owners = np.repeat(ids[row:row + len(begin) - 1], np.diff(begin))
                order = np.lexsort((owners, hashes))
                hashes, owners = hashes[order], owners[order]
                new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
                smallest = owners[new][np.cumsum(new) - 1]
                repeated = (owners > smallest) & np.concatenate(
                    ([True], (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])))
                yield packed(owners[new], hashes[new], (hashes[new] % np.uint64(buckets)).astype(np.int64), buckets)
                yield packed(owners[repeated], hashes[repeated], owners[repeated] % buckets, buckets, kind=1)
    return run


def _answers(buckets: int):
    """Of one bucket of runs, those that a document with a smaller id holds as well, dealt by document."""
    def run(table: pa.Table) -> pa.Table:
        owners, hashes = unpacked(table, np.uint64)
        order = np.argsort(hashes, kind="stable")
        owners, hashes = owners[order], hashes[order]
        if len(hashes):
            new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
            repeated = owners > np.minimum.reduceat(owners, np.flatnonzero(new))[np.cumsum(new) - 1]
            owners, hashes = owners[repeated], hashes[repeated]
        known, answers = unpacked(table, np.uint64, kind=1)
        owners, hashes = np.concatenate((owners, known)), np.concatenate((hashes, answers))
        return pa.Table.from_batches([packed(owners, hashes, owners % buckets, buckets)])
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document with repeated runs."""
    owners, hashes = unpacked(table, np.uint64)
    order = np.argsort(owners, kind="stable")
    ids, starts = np.unique(owners[order], return_index=True)
    runs = [part.tobytes() for part in np.split(hashes[order], starts[1:])] if len(ids) else []
    return pa.table({"id": pa.array(ids, pa.int64()), "runs": pa.array(runs, pa.binary())})


def _compressed(batches):
    """Texts on their way to a join, which would otherwise move them in full length."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
                               pa.array([len(t) for t in texts], pa.int64())], ["id", "packed", "size"])


def _without(size: int):
    """Cut the words that repeated runs cover."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = [codec.decompress(t, n, asbytes=True) if n else b""
                     for t, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            for row, words in blocks(pa.array(texts, pa.large_binary()).cast(pa.large_string())):
                hashes, begin = words.windows(size)
                n = np.diff(words.first)
                texts, removed = [], []
                for i, found in enumerate(batch.column(3)[row:row + len(n)].to_pylist()):
                    kept = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes().split()
                    spans = []
                    if found:
                        runs = np.unique(np.frombuffer(found, np.uint64))
                        own = hashes[begin[i]:begin[i + 1]]
                        starts = np.flatnonzero(runs[np.minimum(np.searchsorted(runs, own), len(runs) - 1)] == own)
                        gap = np.flatnonzero(np.diff(starts) > size) + 1
                        spans = list(zip(starts[np.append(0, gap)].tolist() if len(starts) else [],
                                         (starts[np.append(gap - 1, len(starts) - 1)] + size).tolist()
                                         if len(starts) else []))
                        edges = [0, *(x for span in spans for x in span), len(kept)]
                        kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in kept[a:b]]
                    texts.append(b" ".join(kept))
                    removed.append([{"start": a, "end": b} for a, b in spans])
                yield pa.record_batch([batch.column(0)[row:row + len(n)], pa.array(texts, pa.binary()).cast(pa.string()),
                                       pa.array(n, pa.int64()), pa.array(removed, kind)],
                                      ["id", "text", "n_words", "removed"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """Remove every word covered by a run of ``size`` words that an earlier document holds.

    Earlier means a smaller id; all runs are judged on the input. Returns one row per row
    of ``docs``: ``id_col``, ``text`` (the kept words, joined by single spaces), ``n_words``
    before removal, and ``removed``, the maximal intervals of word positions that went
    (end exclusive). A null text counts as empty. Rows with a null id neither lose words
    nor make others lose them; rows that share an id don't affect each other. Runs are
    compared by 64-bit hashes.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    buckets = buckets_for(own, "text")
    runs = own.where("id is not null").mapInArrow(_dealt(size, buckets), SCHEMA)
    answers = gathered(gathered(runs, buckets).applyInArrow(_answers(buckets), SCHEMA), buckets).applyInArrow(
        _by_document, "id long, runs binary")
    return (own.mapInArrow(_compressed, "id long, packed binary, size long")
            .join(answers, "id", "left").select("id", "packed", "size", "runs")
            .mapInArrow(_without(size), "id long, text string, n_words long, removed array<struct<start:long,end:long>>")
            .withColumnRenamed("id", id_col))


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Words that each document loses to passages of 13 or more words of earlier ones."""
    kept = remove_repeats(read(spark, data_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return kept.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
