"""Triplet counts for high-cardinality grouping keys, such as files, records or genes.

`frames.count_tokens` relies on partial aggregation reducing many tokens to a few groups. With thousands
of small groups its partial counts would be as large as the input, so here each task pre-aggregates with
NumPy instead and returns a few dozen rows per group to Spark.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from strandwatch.functions.dna import FRAME_COLUMNS, pieces
from strandwatch.functions.triplet_coder import EncodedTexts, TripletCoder
from strandwatch.operators.sequences.frames import drop_headers

# Longer lines are split at a multiple of 3 before they are sent to the Python workers.
LONG_LINE_LENGTH = 30_000


def _count_labels(
    encoded: EncodedTexts, n_codes: int, width: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the distinct keys of an encoded batch and their counts, indexed by frame, key and label."""
    keys = encoded.rows.to_pandas()
    group_ids = keys.groupby(list(keys), sort=False, dropna=False).ngroup().to_numpy()
    first_rows = np.unique(group_ids, return_index=True)[1]
    codes = encoded.codes * encoded.leading(width)
    bin_starts = np.repeat(group_ids * n_codes, encoded.spans // 3)
    counts = [
        np.bincount(bin_starts + codes[offset::3], minlength=len(first_rows) * n_codes)
        for offset in range(3)
    ]
    return (
        encoded.rows.take(first_rows),
        np.stack(counts).reshape(3, -1, n_codes)[:, :, 1:],
    )


def count_partial(
    texts: DataFrame, keys: Sequence[str], coder: TripletCoder, width: int
) -> DataFrame:
    """Return partial counts ``*keys, label, rf1, rf2, rf3`` of tokens in the first ``width`` positions of ``bases``.

    A key that spans multiple batches has multiple rows per label. Aggregate them with `sum_frames`.
    """
    names = [*keys, "label", *FRAME_COLUMNS]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        labels = pa.array(coder.labels[1:], pa.string())
        for encoded in coder.encode(batches, "bases"):
            groups, counts = _count_labels(encoded, len(coder.labels), width)
            group, label = np.nonzero(counts.any(axis=0))
            yield pa.record_batch(
                [
                    *groups.take(group).columns,
                    labels.take(label),
                    *counts[:, group, label],
                ],
                names,
            )

    schema = f"{texts.select(*keys).schema.toDDL()}, label string, rf1 bigint, rf2 bigint, rf3 bigint"
    return texts.select(*keys, "bases").mapInArrow(aggregate_batches, schema)


def count_partial_vectors(
    texts: DataFrame,
    keys: Sequence[str],
    coder: TripletCoder,
    width: int,
    **frames: Sequence[int],
) -> DataFrame:
    """Like `count_partial`, but return count arrays, with one row per key in each batch.

    Each extra keyword argument maps an output column to the frames summed into it. An array holds one
    count per coder label, in sorted label order.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in coder.encode(batches, "bases"):
            groups, counts = _count_labels(encoded, len(coder.labels), width)
            offsets = np.arange(len(groups) + 1) * counts.shape[2]
            for name, frame_numbers in frames.items():
                vectors = sum(counts[frame - 1] for frame in frame_numbers)
                groups = groups.append_column(
                    name, pa.ListArray.from_arrays(offsets, vectors.ravel())
                )
            yield groups

    schema = ", ".join(
        [
            texts.select(*keys).schema.toDDL(),
            *(f"{name} array<bigint>" for name in frames),
        ]
    )
    return texts.select(*keys, "bases").mapInArrow(aggregate_batches, schema)


def split_long_lines(lines: DataFrame, overlap: int = 2) -> DataFrame:
    """Drop headers and add ``bases``, splitting lines longer than `LONG_LINE_LENGTH` into overlapping chunks."""
    return drop_headers(lines).withColumn(
        "bases", explode(pieces(col("line"), LONG_LINE_LENGTH, overlap))
    )


def count_partial_from_lines(
    lines: DataFrame, keys: Sequence[str], coder: TripletCoder
) -> DataFrame:
    """Apply `count_partial` to every non-header line in full. Reading frames restart on each line."""
    return count_partial(split_long_lines(lines), keys, coder, LONG_LINE_LENGTH)


def sum_frames() -> list[Column]:
    """Return aggregate expressions that sum the partial counts for each frame."""
    return [F.sum(name).alias(name) for name in FRAME_COLUMNS]
