"""Streaming deduplication of redelivered records and repeated lines, with compact state and no lateness limit."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, unhex
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strandwatch.functions.general import floor_div
from strandwatch.operators.logs.entries import RECORD_KEY

OFFSETS_PER_BLOCK = 2**14


def _filter_unseen_offsets(
    _, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(OFFSETS_PER_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
    for pdf in parts:
        bit_positions, first_indices = np.unique(
            pdf["msg_offset"].to_numpy() % OFFSETS_PER_BLOCK, return_index=True
        )
        yield pdf.iloc[first_indices[~seen[bit_positions]]]
        seen[bit_positions] = True
    state.update((bytearray(np.packbits(seen)),))


def deduplicate_deliveries(
    df: DataFrame, *columns: str, aggregated: bool = False
) -> DataFrame:
    """Deduplicate a stream by record key, returning the key and the given columns of each first delivery.

    The state is one bitmap per block of a partition's offsets, so no watermark is needed and a hot partition
    is spread across tasks. Set ``aggregated`` if a streaming aggregation follows, as Spark then needs append mode.
    """
    with_block = df.select(
        *RECORD_KEY, *columns, floor_div("msg_offset", OFFSETS_PER_BLOCK).alias("block")
    )
    grouped = with_block.groupBy("topic", "partition_no", "block")
    output_mode = "append" if aggregated else "update"
    deduplicated = grouped.applyInPandasWithState(
        _filter_unseen_offsets,
        with_block.schema,
        "seen binary",
        output_mode,
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated.drop("block")


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, within each Arrow batch and against the previous one. A line in every batch is emitted once."""
    previous_lines = None
    for batch in batches:
        lines = batch["line"].unique()
        yield pa.record_batch(
            {
                "line": (
                    lines
                    if previous_lines is None
                    else lines.filter(pc.invert(pc.is_in(lines, previous_lines)))
                )
            }
        )
        previous_lines = lines


def deduplicate_lines(df: DataFrame) -> DataFrame:
    """Return the first occurrence of each ``line`` in a stream. State holds only its SHA-256, whatever its length.

    Spark's streaming deduplication has no map-side step, so high-volume duplicates are reduced before the shuffle.
    """
    lines = df.select("line").mapInArrow(_drop_recent_duplicates, "line string")
    return (
        lines.withColumn("digest", unhex(sha2("line", 256)))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
