"""Finding benchmark items inside training documents.

A document is compared with an item through windows of the item's own length. Each window
gets a SimHash of its word shingles. The items' fingerprints lie in a multi-index: four
tables keyed by 16 of the 64 bits, each holding an item under every key near its own, so
that a look-up of the window's four keys meets every item within the Hamming radius.
Those candidates are then compared exactly, by weighted Jaccard similarity of shingles.

Windows with too few shingles of any item cannot reach the similarity and are passed over.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitecast.llm.tables import read, shared
from bitecast.llm.words import blocks

RADIUS = 19  # of 64 bits; similarity 0.8 gives about 10
ITEMS_PER_PASS = 500  # bounds what one pass sends to the executors; more items take more passes
_NEAR = np.array([sum(1 << bit for bit in bits) for k in range(RADIUS // 4 + 1) for bits in combinations(range(16), k)],
                 np.uint64)


def _bits(shingles: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as rows of +1 and -1."""
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _print(votes: np.ndarray) -> np.ndarray:
    """SimHashes from the summed bits of each row."""
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()


class Index:
    """Fingerprints and shingles of some benchmark items."""

    def __init__(self, items: list[tuple[int | None, str | None]], size: int, percent: int):
        self.size, self.percent = size, percent
        self.short: dict[int, tuple[np.ndarray, list]] = {}
        self.ids: list = []
        self.sets: list[np.ndarray] = []
        for row, words in blocks(pa.array([text for _, text in items], pa.string()), lower=True):
            shingles, begin = words.windows(size)
            for i in range(len(begin) - 1):
                if begin[i + 1] > begin[i]:
                    self.ids.append(items[row + i][0])
                    self.sets.append(np.sort(shingles[begin[i]:begin[i + 1]]))
            for length in range(1, size):
                whole, begin = words.windows(length)
                own = np.flatnonzero(np.diff(words.first) == length)
                hashes, ids = self.short.get(length, (np.zeros(0, np.uint64), []))
                if len(own):
                    self.short[length] = np.concatenate((hashes, whole[begin[own]])), ids + [items[row + i][0] for i in own]
        self.lengths = np.array([len(s) for s in self.sets], np.int64)
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.sets]))
        self.prints = np.concatenate([np.zeros(0, np.uint64), *(_print(_bits(s).sum(0)[None]) for s in self.sets)])
        self.tables = []
        for k in range(4):
            keys = (((self.prints >> np.uint64(16 * k)) & np.uint64(0xFFFF))[:, None] ^ _NEAR).astype(np.int64)
            order = np.argsort(keys, axis=None, kind="stable")
            edges = np.searchsorted(keys.ravel()[order], np.arange((1 << 16) + 1))
            self.tables.append((edges, (order // len(_NEAR)).astype(np.uint16)))

    def near(self, prints: np.ndarray, length: int) -> list[tuple[int, int, int]]:
        """``(distance, window, item)`` of items of one length within the radius, nearest first."""
        found = []
        for k, (edges, items) in enumerate(self.tables):
            keys = ((prints >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64)
            counts = edges[keys + 1] - edges[keys]
            window = np.repeat(np.arange(len(prints)), counts)
            inner = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
            item = items[edges[keys][window] + inner].astype(np.int64)
            fits = self.lengths[item] == length
            found.append(window[fits] * len(self.ids) + item[fits])
        window, item = np.divmod(np.unique(np.concatenate(found)), max(1, len(self.ids)))
        distance = np.bitwise_count(prints[window] ^ self.prints[item])
        near = np.flatnonzero(distance <= RADIUS)
        return sorted(zip(distance[near].tolist(), window[near].tolist(), item[near].tolist()))

    def matches(self, windows: dict[int, np.ndarray]) -> Iterator[tuple[int | None, int, int, float]]:
        """``(item id, first word, words, similarity)`` of each item found in one text.

        ``windows`` has the text's word sequences by length. Items of fewer words than a shingle
        must stand in the text in full.
        """
        for length, (hashes, ids) in self.short.items():
            found, first = np.unique(windows[length], return_index=True)
            for i in np.flatnonzero(np.isin(hashes, found)):
                yield ids[i], int(first[np.searchsorted(found, hashes[i])]), length, 1.0
        if self.ids and len(windows[self.size]):
            yield from self._similar(windows[self.size])

    def _similar(self, shingles: np.ndarray) -> Iterator[tuple[int | None, int, int, float]]:
        hit = self.known[np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)] == shingles
        hits = np.concatenate(([0], np.cumsum(hit)))
        if 100 * hits[-1] < self.percent * self.lengths.min():
            return
        votes = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(_bits(shingles), axis=0, dtype=np.int32)))
        for length in np.unique(self.lengths):
            width = min(int(length), len(shingles))
            starts = np.flatnonzero(100 * (hits[width:] - hits[:-width]) >= self.percent * length)
            if not len(starts):
                continue
            done = set()
            for _, window, item in self.near(_print(votes[starts + width] - votes[starts]), length):
                if item not in done:
                    start = int(starts[window])
                    similarity = weighted_jaccard(shingles[start:start + width], self.sets[item])
                    if 100 * similarity >= self.percent:
                        done.add(item)
                        yield self.ids[item], start, width + self.size - 1, similarity


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over joint weight, where a shingle weighs as often as it occurs."""
    both, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = np.bincount(at[:len(a)], minlength=len(both)), np.bincount(at[len(a):], minlength=len(both))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def _indexes(docs: DataFrame, items: DataFrame, size: int, percent: int):
    """Broadcast indexes that together hold all items, a bounded number in each."""
    part: list = []
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    for row in rows:
        part.append(tuple(row))
        if len(part) == ITEMS_PER_PASS:
            yield shared(docs.sparkSession, Index(part, size, percent))
            part = []
    if part:
        yield shared(docs.sparkSession, Index(part, size, percent))


def _texts(column: pa.Array, index: Index) -> Iterator[tuple[int, dict[int, np.ndarray]]]:
    """Every text with words, and its word sequences of the lengths that the index compares."""
    for row, words in blocks(column, lower=True):
        found = {length: words.windows(length) for length in (*index.short, index.size)}
        for i in np.flatnonzero(np.diff(words.first)):
            yield row + int(i), {length: hashes[begin[i]:begin[i + 1]] for length, (hashes, begin) in found.items()}


def find_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    Returns ``doc_id, item_id, first_word, n_words, similarity``: the window closest to the
    item, as word positions. ``items`` has ``item_id`` and ``text``. Items of fewer than ``size``
    words are found where they stand in full. Texts and items that are null or empty match nothing. Repeated documents or items are
    compared one by one.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"

    def search(index):
        def run(batches):
            own = pickle.loads(index.value)
            for batch in batches:
                rows = [(batch.column(0)[row].as_py(), *match) for row, windows in _texts(batch.column(1), own)
                        for match in own.matches(windows)]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          [field.split()[0] for field in schema.split(", ")])
        return run

    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(docs, items, size, percent):
        found = found.unionByName(own.mapInArrow(search(index), schema))
    return found


def without_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    column = docs.columns.index("text")

    def clean(index):
        def run(batches):
            own = pickle.loads(index.value)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for row, windows in _texts(batch.column(column), own):
                    keep[row] = next(own.matches(windows), None) is None
                yield batch.filter(pa.array(keep))
        return run

    for index in _indexes(docs, items, size, percent):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def leaked_items(spark, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or nearly so."""
    return find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
