"""Exact frequency spectra of integers with far more distinct values than fit in one task's memory."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task sorts one run of about this many values at a time before the shuffle, and one bucket at a time after it.
NUMBERS_PER_RUN = 2**22
NUMBERS_PER_TASK = 2**24
BUCKETS_PER_TASK = 8
# Multiplicative hash: an odd multiplier is a bijection at any bit width and spreads nearby values over the full range.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _iter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Flatten the batches' single array column and yield its values in runs of about `NUMBERS_PER_RUN`."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch[0].flatten().to_numpy())
        n_buffered += len(buffer[-1])
        if n_buffered >= NUMBERS_PER_RUN:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _pack_integers(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max()).newbyteorder("<")).tobytes()


def _unpack_integers(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // size}").astype(np.int64)


def _bucket_spectrum(bucket: pa.Table) -> pa.Table:
    rows = bucket.to_pylist()
    hashes = np.concatenate(
        [
            row["first"] + np.cumsum(_unpack_integers(row["gaps"], row["size"]))
            for row in rows
        ]
    )
    counts = np.concatenate(
        [_unpack_integers(row["counts"], row["size"]) for row in rows]
    )
    order = np.argsort(hashes)
    totals = np.add.reduceat(
        counts[order], np.flatnonzero(np.diff(hashes[order], prepend=-1))
    )
    return pa.table(
        list(np.unique(totals, return_counts=True)), ["occurrences", "n_distinct"]
    )


def occurrence_spectrum(
    df: DataFrame, column: str, bits: int, estimated_count: int
) -> DataFrame:
    """Return ``occurrences, n_distinct`` for an array column of integers in the range ``[0, 2**bits)``.

    Each run is pre-aggregated map-side, so a frequent value is shuffled only once per run. A run emits one
    row per bucket, with its sorted, delta-encoded hashes and their counts packed into the smallest integer types
    that fit. The numbers of buckets and tasks scale with ``estimated_count``, which never affects the result.
    """
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_count // NUMBERS_PER_TASK + 1,
    )
    bucket_width = 2**bits // (n_tasks * BUCKETS_PER_TASK) + 1
    multiplier = HASH_MULTIPLIER >> 64 - bits | 1
    mask = 2**bits - 1

    def aggregate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_runs(batches):
            hashes, counts = np.unique(run * multiplier & mask, return_counts=True)
            buckets = hashes // bucket_width
            starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            deltas = np.diff(hashes, prepend=0)
            deltas[starts] = 0
            bounds = [*starts.tolist(), len(hashes)]
            packed = (
                [_pack_integers(values[start:end]) for start, end in pairwise(bounds)]
                for values in (deltas, counts)
            )
            columns = [buckets[starts], hashes[starts], np.diff(bounds), *packed]
            yield pa.record_batch(
                columns, ["bucket", "first", "size", "gaps", "counts"]
            )

    return (
        df.select(column)
        .mapInArrow(
            aggregate_runs,
            "bucket bigint, first bigint, size bigint, gaps binary, counts binary",
        )
        .repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_bucket_spectrum, "occurrences bigint, n_distinct bigint")
        .groupBy("occurrences")
        .agg(F.sum("n_distinct").alias("n_distinct"))
    )
