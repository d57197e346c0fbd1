"""Dealing many small values out over the cluster in few rows.

A packet is one row that carries the values of one bucket, grouped by owner. It costs
little more than the values themselves, where a row for each value would cost several
times that in a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitecast.llm.tables import partitions

SCHEMA = "bucket int, kind int, owners binary, counts binary, data binary"
_NAMES = ["bucket", "kind", "owners", "counts", "data"]


def buckets_for(texts: DataFrame, column: str, megabytes: int = 64) -> int:
    """How many buckets the words of a table need so that each gets those of about ``megabytes`` of text.

    A task's memory thus stays the same when the table grows; small tables get the session's
    number of shuffle partitions.
    """
    size: Column = F.sum(F.octet_length(column).cast("long"))
    return max(partitions(texts.sparkSession), -(-(texts.agg(size).first()[0] or 0) // (megabytes << 20)))


def gathered(packets: DataFrame, buckets: int):
    """Packets grouped by bucket, each bucket in a task of its own."""
    return packets.repartitionById(buckets, F.col("bucket")).groupBy("bucket")


def packed(owners: np.ndarray, values: np.ndarray, bucket: np.ndarray, buckets: int, kind: int = 0) -> pa.RecordBatch:
    """Packets of ``values`` (any fixed-size type) by ``bucket``, each value with its owner."""
    order = np.lexsort((owners, bucket))
    owners, values = owners[order], values[order]
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows: list = []
    for k in np.flatnonzero(np.diff(cuts)):
        own = owners[cuts[k]:cuts[k + 1]]
        new = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        rows.append((int(k), kind, own[new].tobytes(), np.diff(new, append=len(own)).astype(np.int32).tobytes(),
                     values[cuts[k]:cuts[k + 1]].tobytes()))
    columns = list(zip(*rows)) or [[]] * 5
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), *[pa.binary()] * 3))],
                           _NAMES)


def unpacked(table: pa.Table, dtype, kind: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Owners and values of all packets of one kind."""
    owners, values = [np.zeros(0, np.int64)], [np.zeros(0, dtype)]
    for of_kind, own, counts, data in zip(*(table.column(c).to_pylist() for c in _NAMES[1:])):
        if of_kind == kind:
            owners.append(np.repeat(np.frombuffer(own, np.int64), np.frombuffer(counts, np.int32)))
            values.append(np.frombuffer(data, dtype))
    return np.concatenate(owners), np.concatenate(values)
