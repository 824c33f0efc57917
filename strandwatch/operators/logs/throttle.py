"""Throttle alerts to at most one per cooldown period for each host and program.

Whether an alert is sent depends on the previously sent alert, so the rule is sequential. It is
parallelized as a state machine scan over time blocks. The first pass computes when each block's last
cooldown ends for every possible entry state. A short second pass per source chains the blocks to
resolve their actual entry states, and the third emits each block's sent alerts. All three passes
stream sorted rows, so row size doesn't grow with a source's alert rate.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from strandwatch.functions.clock import MICROS_PER_SECOND, to_micros
from strandwatch.functions.general import floor_div
from strandwatch.operators.logs.entries import RECORD_KEY, deduplicate_records
from strandwatch.operators.scaling import join_skewed

SOURCE_KEY = ("host", "program")
COOLDOWN_SECONDS = 600
COOLDOWNS_PER_BLOCK = 32
# Sentinels that sort before all real timestamps: a block's entry transition, and no previous cooldown.
ENTRY, NEVER_BUSY = -(2**62), -(2**61)
ROWS_PER_BATCH = 10_000

# A transition can be taken if the current cooldown ends by ``at``; the next cooldown then ends at ``free_at``.
Transitions = tuple[np.ndarray, np.ndarray]
ScanFunction = Callable[[Iterator[Transitions]], Transitions]


def _scan_sorted_groups(
    df: DataFrame, keys: Sequence[str], scan_fn: ScanFunction
) -> DataFrame:
    """Stream each key's ``at, free_at`` rows to ``scan_fn`` in sorted batches and return the resulting transitions."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Transitions]]:
        for batch in filter(len, batches):
            *key_arrays, at, free_at = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            boundaries = (
                np.flatnonzero(
                    np.any([values[1:] != values[:-1] for values in key_arrays], axis=0)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(values[start] for values in key_arrays), (
                    at[start:end],
                    free_at[start:end],
                )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (key, scan_fn(map(itemgetter(1), parts)))
            for key, parts in groupby(split_by_key(batches), itemgetter(0))
        )
        rows = (
            (*key, *transition)
            for key, transitions in results
            for transition in zip(*transitions)
        )
        for batch_rows in batched(rows, ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)

    df = df.select(*keys, "at", "free_at")
    schema = to_arrow_schema(df.schema)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "at")
        .mapInArrow(scan_partition, df.schema)
    )


def _summarize_block_transitions(parts: Iterator[Transitions]) -> Transitions:
    """Reduce a block's alerts to transitions from latest entry time (``at``) to final cooldown end (``free_at``).

    All possible entry states are advanced together, and those that reach the same alert are merged.
    """
    entry_times = np.empty(0, np.int64)
    cooldown_ends = np.empty(0, np.int64)
    first_cooldown_end = None
    for at, free_at in parts:
        # A cooldown carried over from an earlier block ends before that of this block's first alert would.
        first_cooldown_end = (
            free_at[0] if first_cooldown_end is None else first_cooldown_end
        )
        if not len(entry_times) or entry_times[-1] < first_cooldown_end:
            candidates = at[: np.searchsorted(at, first_cooldown_end) + 1]
            entry_times = np.append(entry_times, candidates)
            cooldown_ends = np.append(cooldown_ends, candidates)
        while (can_advance := cooldown_ends <= at[-1]).any():
            cooldown_ends[can_advance] = free_at[
                np.searchsorted(at, cooldown_ends[can_advance])
            ]
        distinct_mask = np.append(cooldown_ends[1:] != cooldown_ends[:-1], True)
        entry_times = entry_times[distinct_mask]
        cooldown_ends = cooldown_ends[distinct_mask]
    return entry_times, cooldown_ends


def _follow_transitions(
    parts: Iterator[Transitions], start: int = NEVER_BUSY
) -> Transitions:
    """Take the first transition after each cooldown, returning its ``at`` and the end of the preceding cooldown."""
    selected_times, cooldown_ends = [], [start]
    for at, free_at in parts:
        while (index := np.searchsorted(at, cooldown_ends[-1])) < len(at):
            selected_times.append(at[index])
            cooldown_ends.append(free_at[index])
    return np.array(selected_times), np.array(cooldown_ends[:-1])


def _follow_from_block_entry(parts: Iterator[Transitions]) -> Transitions:
    """Return the transitions taken after a block's entry transition. Without one, all its alerts are suppressed."""
    selected_times, cooldown_ends = _follow_transitions(parts, ENTRY)
    after_entry = slice(1, None if selected_times[0] == ENTRY else 1)
    return selected_times[after_entry], cooldown_ends[after_entry]


def throttle(
    alerts: DataFrame,
    *columns: str,
    pause_seconds: int = COOLDOWN_SECONDS,
    pauses_per_block: int = COOLDOWNS_PER_BLOCK,
) -> DataFrame:
    """Return the alerts to send, as ``*RECORD_KEY, msg_time, host, program, *columns, n_held``.

    Alerts are processed in ``msg_time`` order, with ties broken by record key. ``n_held`` counts the
    alerts suppressed during each sent alert's cooldown.
    """
    cooldown = pause_seconds * MICROS_PER_SECOND
    block_length = cooldown * pauses_per_block
    timestamped = alerts.withColumn("at", to_micros(col("msg_time")))
    alert_times = timestamped.select(*SOURCE_KEY, "at").distinct()
    transitions = alert_times.withColumns(
        {"block": floor_div("at", block_length), "free_at": col("at") + cooldown}
    )
    block_key = [*SOURCE_KEY, "block"]

    entry_states = _scan_sorted_groups(
        _scan_sorted_groups(transitions, block_key, _summarize_block_transitions),
        SOURCE_KEY,
        _follow_transitions,
    )
    # Use the ENTRY sentinel so that the carried-over cooldown sorts before the block's own transitions.
    entry_rows = entry_states.withColumns(
        {"block": floor_div("at", block_length), "at": lit(ENTRY)}
    )
    sent_bucket = floor_div("at", cooldown)
    cooldowns = _scan_sorted_groups(
        transitions.unionByName(entry_rows), block_key, _follow_from_block_entry
    ).select(
        *SOURCE_KEY,
        col("at").alias("sent_at"),
        explode(array(sent_bucket, sent_bucket + 1)).alias("slot"),
    )

    # Each time bucket is one cooldown long and overlaps at most two cooldowns, which bounds the join fan-out.
    sent_alert = F.min(struct("msg_time", *RECORD_KEY, *columns)).alias("sent")
    bucketed = deduplicate_records(
        timestamped,
        *SOURCE_KEY,
        "msg_time",
        "at",
        floor_div("at", cooldown).alias("slot"),
        *columns,
    )
    return (
        join_skewed(bucketed, cooldowns, [*SOURCE_KEY, "slot"])
        .where((col("at") - col("sent_at")).between(0, cooldown - 1))
        .groupBy(*SOURCE_KEY, "sent_at")
        .agg(sent_alert, (count("*") - 1).alias("n_held"))
        .select("sent.*", *SOURCE_KEY, "n_held")
        .select(*RECORD_KEY, "msg_time", *SOURCE_KEY, *columns, "n_held")
    )
