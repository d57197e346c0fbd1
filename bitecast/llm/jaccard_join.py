"""Near-duplicate groups by exact Jaccard similarity of word n-grams.

Two texts link when the sets of their word n-grams have a Jaccard similarity of at
least a threshold; groups are what links reach. The join is a T-occurrence search (find
the sets that occur on at least T of a query's inverted lists), made to fit a cluster:

1. Texts with equal sets share one fingerprint and count as one from here on.
2. A set can only have a partner if at least T of its n-grams occur in other sets. The
   n-grams in a fixed part of the hash range are dealt out and counted; a text with more
   of its own there than T allows is settled, and most texts are.
3. Of the rest, linked sets always share a run of two n-grams, adjacent in hash order,
   near the start of that order. These runs tie candidates into clusters. Clusters that
   one task can't search are split again, by the rarest n-grams of each set.
4. Inside a cluster each query merges its short inverted lists, probes the long ones by
   binary search, and keeps the sets that reach the required overlap (DivideSkip). Sets
   already reached leave the index, so a group of near copies is searched a few times,
   not once per pair. Large clusters are searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitecast.llm.components import connected_components
from bitecast.llm.tables import partitions, read, written
from bitecast.llm.words import blocks, mix

BLOCK_SETS = 2048  # sets of one cluster that a task searches together
FILTER_BITS = 1 << 26
FILTER_PART = 1 << 20  # bits that are set together
_RUN = np.uint64(0xD6E8FEB86659FD93)


def ngram_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct n-gram hashes of each text, block by block with the first row.

    A text with fewer than ``size`` words has its whole word sequence as the only n-gram.
    """
    for row, words in blocks(texts, lower=True):
        rolled, begin = words.windows(size)
        sets = [np.unique(rolled[i:j]) for i, j in zip(begin[:-1], begin[1:])]
        counts = np.diff(words.first)
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            word = words.hashes()
            for i in short:
                value = np.array([counts[i]], np.uint64)
                for w in word[words.first[i]:words.first[i + 1]]:
                    value = mix(value ^ w) + _RUN
                sets[i] = value
        yield row, sets


def fingerprint(members: np.ndarray) -> int:
    """A 64-bit hash of a set of n-gram hashes."""
    return int(mix(np.array([mix(members).sum(dtype=np.uint64) + np.uint64(len(members))])).view(np.int64)[0])


def _slice(members: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams that are counted across texts: a fixed part of all hash values.

    The part is twice what a linked set may have on its own, so that most texts without
    a partner already show more of them here.
    """
    return members[:np.searchsorted(members, np.uint64((200 - 2 * percent) * ((1 << 64) // 100)))]


def _fingerprints(size: int, percent: int):
    def run(batches):
        for batch in batches:
            for row, sets in ngram_sets(batch.column(1), size):
                yield pa.record_batch([batch.column(0)[row:row + len(sets)],
                                       pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array([len(_slice(s, percent)) for s in sets], pa.int64()),
                                       pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64())],
                                      ["id", "n_shingles", "counted", "print"])
    return run


def _dealt_counts(prints: np.ndarray, counts: np.ndarray, buckets: int) -> list:
    """Rows ``bucket, prints, values`` of counts, dealt by fingerprint."""
    bucket = prints % buckets
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    prints, counts = prints[order], counts[order].astype(np.int32)
    return [(int(k), prints[cuts[k]:cuts[k + 1]].tobytes(), counts[cuts[k]:cuts[k + 1]].tobytes())
            for k in np.flatnonzero(np.diff(cuts))]


def _packets(rows: list, kinds: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(kinds)
    types = {"bucket": pa.int32(), "counts": pa.bool_()}
    return pa.record_batch([pa.array(c, types.get(k, pa.binary())) for c, k in zip(columns, kinds)], kinds)


def _dealt(size: int, percent: int, buckets: int):
    """Deal the counted n-grams of each block of texts out by hash: four bytes each, and their set.

    An n-gram that several sets of the block hold is settled here, and goes out once for
    all of them with the mark 0, so a very common one costs a row per block, not per text.
    """
    def run(batches):
        for batch in batches:
            for _, sets in ngram_sets(batch.column(0), size):
                prints = {fingerprint(s): _slice(s, percent) for s in sets if len(s)}
                names = np.fromiter(prints, np.int64, len(prints))
                ngrams = np.concatenate([np.zeros(0, np.uint64), *prints.values()])
                if not len(ngrams):
                    continue
                owner = np.repeat(np.arange(len(names)), [len(s) for s in prints.values()])
                order = np.argsort(ngrams, kind="stable")
                ngrams, owner = ngrams[order], owner[order]
                first = np.concatenate(([True], ngrams[1:] != ngrams[:-1]))
                alone = first & np.concatenate((first[1:], [True]))
                known = np.bincount(owner[~alone], minlength=len(names))
                marks, ngrams = np.where(alone, names[owner], 0)[first], ngrams[first]
                bucket = (ngrams % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                marks, ngrams = marks[order], (ngrams[order] // np.uint64(buckets)).astype(np.uint32)
                rows = [(int(k), False, marks[cuts[k]:cuts[k + 1]].tobytes(), ngrams[cuts[k]:cuts[k + 1]].tobytes())
                        for k in np.flatnonzero(np.diff(cuts))]
                held = np.flatnonzero(known)
                rows.append((int(names[0] % buckets), True, names[held].tobytes(), known[held].astype(np.int32).tobytes()))
                yield _packets(rows, ["bucket", "counts", "prints", "values"])
    return run


def _shared(buckets: int):
    """Of one bucket of n-grams, how many of each set also occur in another set."""
    def run(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table.column(c).to_pylist() for c in ("counts", "prints", "values"))))
        prints = [np.frombuffer(p, np.int64) for is_count, p, _ in rows if is_count]
        counts = [np.frombuffer(v, np.int32) for is_count, _, v in rows if is_count]
        marks = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(p, np.int64) for c, p, _ in rows if not c)])
        ngrams = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(v, np.uint32) for c, _, v in rows if not c)])
        if len(ngrams):
            order = np.argsort(ngrams, kind="stable")
            marks, ngrams = marks[order], ngrams[order]
            new = np.concatenate(([True], ngrams[1:] != ngrams[:-1]))
            starts = np.flatnonzero(new)
            several = np.minimum.reduceat(marks, starts) != np.maximum.reduceat(marks, starts)
            several |= np.logical_or.reduceat(marks == 0, starts)
            found = np.unique(marks[several[np.cumsum(new) - 1] & (marks != 0)], return_counts=True)
            prints.append(found[0])
            counts.append(found[1])
        return pa.Table.from_batches([_packets(_dealt_counts(np.concatenate(prints), np.concatenate(counts), buckets),
                                               ["bucket", "prints", "values"])])
    return run


def _summed(table: pa.Table) -> pa.Table:
    prints = np.frombuffer(b"".join(table.column("prints").to_pylist()), np.int64)
    counts = np.frombuffer(b"".join(table.column("values").to_pylist()), np.int32)
    names, at = np.unique(prints, return_inverse=True)
    return pa.table({"print": names, "shared": np.bincount(at, counts, len(names)).astype(np.int64)})


def _filter(prints: DataFrame) -> np.ndarray:
    """A bit map of fixed size (8 MB) in which the bit of every fingerprint is set."""
    def run(table: pa.Table) -> pa.Table:
        place = table.column("place").to_numpy() & (FILTER_PART - 1)
        bits = np.zeros(FILTER_PART, np.uint8)
        bits[place] = 1
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    place = F.col("print").bitwiseAND(FILTER_BITS - 1).alias("place")
    parts = (prints.select(place).select("place", F.expr(f"cast(place div {FILTER_PART} as int)").alias("part"))
             .groupBy("part").applyInArrow(run, "part int, bits binary"))
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    for part, data in parts.collect():
        bits[part * (FILTER_PART // 32):(part + 1) * (FILTER_PART // 32)] = np.frombuffer(data, np.uint32)
    return bits


def _candidate_sets(size: int, wanted):
    """Sets whose fingerprint is in the filter, and a few others."""
    def run(batches):
        bits = wanted.value
        for batch in batches:
            for _, sets in ngram_sets(batch.column(0), size):
                prints = {fingerprint(s): s for s in sets if len(s) > 1}
                names = np.fromiter(prints, np.int64, len(prints))
                place = names & (FILTER_BITS - 1)
                names = names[(bits[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1]
                yield pa.record_batch([pa.array(names), pa.array([prints[k].tobytes() for k in names.tolist()],
                                                                 pa.binary())], ["print", "ngrams"])
    return run


def _runs(percent: int):
    """The first runs of two n-grams of each set; sets that link share at least one.

    Of n sorted n-grams, the partner lacks a and adds b, with a + t b <= (1 - t) n at
    similarity t. That breaks 2 a + b <= 2 (1 - t) n runs at most, so the smallest run
    that both keep is among the first 2 (1 - t) n + 1 of either.
    """
    def run(batches):
        for batch in batches:
            prints, runs = [], []
            for name, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                s = np.frombuffer(members, np.uint64)
                keep = min(len(s) - 1, 2 * (100 - percent) * len(s) // 100 + 1)
                if keep > 0:
                    runs.append(mix(s[:keep] * _RUN + s[1:keep + 1]))
                    prints.append(np.full(keep, name, np.int64))
            if runs:
                yield pa.record_batch([pa.array(np.concatenate(runs).view(np.int64)), pa.array(np.concatenate(prints))],
                                      ["run", "print"])
    return run


def linked(sets: list[np.ndarray], percent: int, skip: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect every group of sets whose similarity reaches ``percent``.

    Each search takes one set off the index, finds by DivideSkip all remaining sets that
    overlap enough, links and removes them, and goes on from those. ``skip`` gives a
    known component of each set; sets of one component need no link.
    """
    size = np.array([len(s) for s in sets])
    left = np.ones(len(sets), bool)
    links: list[tuple[int, int]] = []
    index: tuple = ()
    indexed = 0
    queue: list[int] = []
    for seed in range(len(sets)):
        if not left[seed]:
            continue
        left[seed] = False
        queue.append(seed)
        while queue:
            query = queue.pop()
            remaining = int(left.sum())
            if not remaining:
                return links
            if not index or remaining * 2 < indexed:  # drop the sets that were reached
                index, indexed = _inverted(sets, np.flatnonzero(left)), remaining
            for other in _overlapping(sets[query], index, size, percent):
                if left[other]:
                    left[other] = False
                    queue.append(int(other))
                    links.append((query, int(other)))
            if skip is not None:
                same = np.flatnonzero(left & (skip == skip[query]))
                left[same] = False
                queue.extend(same.tolist())
    return links


def _inverted(sets: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams, where their lists begin, and the lists of sets one after another."""
    ngrams = np.concatenate([sets[i] for i in rows])
    owner = np.repeat(rows, [len(sets[i]) for i in rows])
    order = np.argsort(ngrams, kind="stable")  # rows ascend, so every list is sorted
    keys, starts = np.unique(ngrams[order], return_index=True)
    return keys, np.append(starts, len(order)), owner[order]


def _overlapping(query: np.ndarray, index: tuple, size: np.ndarray, percent: int) -> np.ndarray:
    """Sets of the index whose Jaccard similarity with ``query`` reaches ``percent``."""
    keys, starts, lists = index
    at = np.searchsorted(keys, query)
    at = at[keys[np.minimum(at, len(keys) - 1)] == query]
    need = -(-percent * len(query) // 100)  # of any partner
    if len(at) < need:
        return np.zeros(0, np.int64)
    lengths = starts[at + 1] - starts[at]
    at = at[np.argsort(lengths, kind="stable")]
    long = min(need - 1, len(at) // 2)
    short, long = at[:len(at) - long], at[len(at) - long:]
    merged = np.sort(np.concatenate([lists[starts[k]:starts[k + 1]] for k in short]))
    found, times = np.unique(merged, return_counts=True)
    keep = times >= need - len(long)
    found, times = found[keep], times[keep]
    for done, k in enumerate(long, 1):
        if not len(found):
            break
        members = lists[starts[k]:starts[k + 1]]
        place = np.minimum(np.searchsorted(members, found), len(members) - 1)
        times = times + (members[place] == found)
        keep = times >= need - (len(long) - done)
        found, times = found[keep], times[keep]
    return found[100 * times >= percent * (len(query) + size[found] - times)]


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        names = table.column("print").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("ngrams").to_pylist()]
        links = linked(sets, percent, table.column("known").to_numpy())
        return pa.table({"a": pa.array(names[[a for a, _ in links]] if links else [], pa.int64()),
                         "b": pa.array(names[[b for _, b in links]] if links else [], pa.int64())})
    return run


def _ngrams(batches):
    """Every n-gram of each set, with the number of n-grams that a linked set needs at least."""
    for batch in batches:
        for name, needed, members in zip(*(c.to_pylist() for c in batch.columns)):
            s = np.frombuffer(members, np.int64)
            yield pa.record_batch([pa.array(s), pa.array(np.full(len(s), name)), pa.array(np.full(len(s), needed))],
                                  ["ngram", "print", "needed"])


def _split(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Clusters of at most BLOCK_SETS sets as they are, larger ones split where no link can be.

    With n-grams ordered from rare to common, two linked sets share one of the first
    (1 - t) n + 1 of each. N-grams that no other set of a large cluster has come first in
    that order, so most sets that only share common passages have nothing left to tie them.
    """
    large = clusters.groupBy("component").count().where(F.col("count") > BLOCK_SETS).select("component")
    if large.isEmpty():
        return clusters
    members = clusters.join(large, "component", "left_semi").select(F.col("node").alias("print"))
    needed = F.ceil(F.octet_length("ngrams") / 8 * percent / 100).cast("long").alias("needed")
    ngrams = written(sets.join(members, "print", "left_semi").select("print", needed, "ngrams")
                     .mapInArrow(_ngrams, "ngram long, print long, needed long"), "ngrams")
    common = ngrams.groupBy("ngram").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    order = Window.partitionBy("print").orderBy(F.col("held").desc(), F.col("ngram").desc())  # from the common end
    rare = (ngrams.join(common.hint("merge"), "ngram").withColumn("rank", F.row_number().over(order))
            .where("rank >= needed").select("ngram", "print"))
    rare = written(rare, "rare")
    low = rare.groupBy("ngram").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low <> high")
    ties = rare.join(low.hint("merge"), "ngram").select(F.col("print").alias("a"), F.col("low").alias("b"))
    return clusters.join(large, "component", "left_anti").unionByName(connected_components(ties))


def _links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links inside clusters. Blocks meet the cluster's first block, then, where that left
    a cluster in several pieces, each other."""
    spread = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    placed = (clusters.join(spread.hint("merge"), "component").where("members > 1")
              .withColumn("blocks", F.ceil(F.col("members") / BLOCK_SETS).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    placed = written(placed.select(F.col("node").alias("print"), "component", "blocks", "block"), "clusters")

    def searched(rows: DataFrame) -> DataFrame:
        return written(rows.join(sets.hint("merge"), "print").select("component", "x", "y", "known", "print", "ngrams")
                       .groupBy("component", "x", "y").applyInArrow(_search(percent), "a long, b long"), "links")

    first = F.when((F.col("block") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.col("blocks") - 1))
    links = searched(placed.select("*", F.explode(F.coalesce(first, F.array("block"))).alias("y"))
                     .select("component", F.lit(0).alias("x"), "y", F.col("print").alias("known"), "print"))
    split = placed.where("blocks > 2")
    if split.isEmpty():
        return links
    known = connected_components(links)
    split = split.join(known.select(F.col("node").alias("print"), F.col("component").alias("known")).hint("merge"), "print", "left")
    split = split.withColumn("known", F.coalesce("known", "print"))
    open_ = split.groupBy("component").agg(F.min("known").alias("lo"), F.max("known").alias("hi")).where("lo <> hi")
    other = F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)).alias("other")
    rest = (split.join(open_.hint("merge"), "component", "left_semi").where("block > 0").select("*", other).where("other <> block")
            .select("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                    "known", "print"))
    return links.unionByName(searched(rest))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4,
                   percent: int = 85) -> DataFrame:
    """Group texts by exact Jaccard similarity of their word n-grams.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id that links reach, the row's own included. Words are
    runs without white space, with A-Z lowered. A null text, or one without words, has
    the size 0 and no links; a text with fewer than ``size`` words has one n-gram, the
    whole sequence. Rows with a null id are grouped as well.
    Rows that repeat an id are grouped one by one. ``percent`` is at least 75.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = written(own.mapInArrow(_fingerprints(size, percent), "id long, n_shingles long, counted long, print long"),
                   "prints")
    distinct = written(rows.where("print is not null").groupBy("print")
                       .agg(F.min("id").alias("id"), F.min("n_shingles").alias("n"), F.min("counted").alias("counted")),
                       "distinct")
    buckets = partitions(spark)
    shared = (own.select("text").mapInArrow(_dealt(size, percent, buckets),
                                            "bucket int, counts boolean, prints binary, values binary")
              .groupBy("bucket").applyInArrow(_shared(buckets), "bucket int, prints binary, values binary")
              .groupBy("bucket").applyInArrow(_summed, "print long, shared long"))
    spare = F.floor(F.col("n") * (100 - percent) / 100)  # n-grams that a linked set may have on its own
    grows = F.col("n") * (100 - percent) >= percent  # the set and one n-gram more are similar enough
    wanted = written(distinct.join(shared.hint("merge"), "print", "left").where(grows)
                     .where(F.col("counted") - F.coalesce("shared", F.lit(0)) <= spare).select("print"), "wanted")
    bits = spark.sparkContext.broadcast(_filter(wanted))
    sets = own.select("text").mapInArrow(_candidate_sets(size, bits), "print long, ngrams binary")
    sets = written(sets.join(wanted.hint("merge"), "print", "left_semi").dropDuplicates(["print"]), "sets")
    runs = sets.select("print", "ngrams").mapInArrow(_runs(percent), "run long, print long")
    runs = written(runs, "runs")
    ties = runs.join(runs.groupBy("run").agg(F.min("print").alias("low"), F.max("print").alias("high"))
                     .where("low <> high").hint("merge"), "run").select(F.col("print").alias("a"), F.col("low").alias("b"))
    links = _links(sets, _split(connected_components(ties), sets, percent), percent)
    groups = connected_components(links)
    names = distinct.join(groups.hint("merge"), distinct["print"] == groups["node"], "left").select(
        "print", "id", F.coalesce("component", "print").alias("component"))
    smallest = names.groupBy("component").agg(F.min("id").alias("component_id"))
    names = names.join(smallest.hint("merge"), "component").select("print", "component_id")
    return rows.join(names.hint("merge"), "print", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_copies(spark, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: four-word n-grams, similarity 0.85 or more."""
    return similar_groups(read(spark, data_dir, "documents"))
