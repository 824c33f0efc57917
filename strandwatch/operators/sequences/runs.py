"""Find maximal runs of any length in sequences. Shared by gap, repeat and reading frame detection.

Runs are detected per tile. Only those at a tile boundary are merged across tiles, so each per-record
task processes at most two rows per tile and frame.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, get, lag, min_by, when

from strandwatch.functions.general import collection_literal
from strandwatch.functions.triplet_coder import EncodedTexts, TripletCoder
from strandwatch.operators.sequences.records import RECORD_KEY

# The overlap must cover the complete triplet after the last one that starts in the tile.
RUN_OVERLAP = 5

_PIECE_SCHEMA = (
    "file_id bigint, header_line_no bigint, tile_start bigint, rule string, frame int, start_pos bigint, "
    "length bigint, code int, flags bigint, first_anchor bigint, last_anchor bigint, at_edge boolean, "
    "goes_on boolean"
)


@dataclass(frozen=True)
class RunRule:
    """Definition of a run in terms of a `TripletCoder`'s labels. Unlabelled tokens never belong to a run.

    ``joins(a, b)`` returns whether b extends a run ending in a. Each run records the bitwise OR of
    ``flags(label)`` over its tokens, and the first and last positions of ``anchor``. ``step`` is 3 for
    runs of triplets in each frame and 1 for runs of consecutive positions. ``longest_only`` lets each tile
    prune all but its longest run per frame, with ties going to the earliest.
    """

    name: str = ""
    joins: Callable[[str, str], bool] = lambda previous, current: True
    flags: Callable[[str], int] = lambda label: 0
    anchor: str | None = None
    min_length: int = 1
    longest_only: bool = False
    step: int = 3


class _RunFinder:
    """A `RunRule` compiled into lookup tables indexed by label code."""

    def __init__(self, rule: RunRule, coder: TripletCoder):
        self.rule = rule
        self.joins = np.zeros((len(coder.labels),) * 2, bool)
        self.joins[1:, 1:] = [
            [rule.joins(a, b) for b in coder.labels[1:]] for a in coder.labels[1:]
        ]
        self.flags = coder.table(rule.flags, 0, np.uint64)
        self.flags = self.flags.astype(np.min_scalar_type(self.flags.max()))
        self.anchor = coder.labels.index(rule.anchor) if rule.anchor else -1

    def pieces(
        self, encoded: EncodedTexts, valid_mask: np.ndarray, frame_offset: int
    ) -> pa.RecordBatch:
        """Return the run segments in one frame of a batch of tiles, limited to the positions in ``valid_mask``."""
        step = self.rule.step
        codes = encoded.codes[frame_offset::step].copy()
        is_valid = valid_mask[frame_offset::step].copy()
        # The last position is padding, so it never starts or ends a run.
        continues = self.joins.take(
            codes[:-1].astype(np.int32) * len(self.joins) + codes[1:]
        )
        continues_in_tile = continues & is_valid[:-1] & is_valid[1:]
        first = np.flatnonzero(is_valid & ~np.concatenate([[False], continues_in_tile]))
        last = np.flatnonzero(is_valid[:-1] & ~continues_in_tile)

        tile_offsets = encoded.starts // step
        tile_ids = np.searchsorted(tile_offsets, first, side="right") - 1
        tile_start = encoded.rows["tile_start"].to_numpy()[tile_ids]
        at_edge = continues[last] | (
            (first == tile_offsets[tile_ids]) & (tile_start > 0)
        )
        keep = at_edge | self._is_worth_reporting(tile_ids, last - first + 1)
        first, last, tile_ids, tile_start, at_edge = (
            a[keep] for a in (first, last, tile_ids, tile_start, at_edge)
        )

        def to_positions(indices: np.ndarray) -> pa.Array:
            outside_run = (indices < first) | (indices > last)
            return pa.array(
                tile_start
                + (indices - tile_offsets[tile_ids]) * step
                + frame_offset
                + 1,
                mask=outside_run,
            )

        anchors = np.concatenate(
            [[-1], np.flatnonzero(codes == self.anchor), [len(codes)]]
        )
        bounds = np.column_stack([first, last + 1]).ravel()
        columns = {
            name: encoded.rows[name].take(tile_ids)
            for name in (*RECORD_KEY, "tile_start")
        } | {
            "rule": pa.repeat(self.rule.name, len(first)),
            "frame": np.full(len(first), frame_offset + 1, np.int32),
            "start_pos": to_positions(first),
            "length": last - first + 1,
            "code": codes[first].astype(np.int32),
            "flags": np.bitwise_or.reduceat(self.flags.take(codes), bounds)[::2].astype(
                np.int64
            ),
            "first_anchor": to_positions(anchors[np.searchsorted(anchors, first)]),
            "last_anchor": to_positions(
                anchors[np.searchsorted(anchors, last, side="right") - 1]
            ),
            "at_edge": at_edge,
            "goes_on": continues[last],
        }
        return pa.record_batch(columns)

    def _is_worth_reporting(
        self, tile_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        keep = lengths >= self.rule.min_length
        if self.rule.longest_only:
            sort_order = np.lexsort((-lengths, tile_ids))
            keep[sort_order[1:][np.diff(tile_ids[sort_order]) == 0]] = False
        return keep


def find_runs(
    tiles: DataFrame, width: int, coder: TripletCoder, rules: Sequence[RunRule]
) -> DataFrame:
    """Find maximal runs across tiles of the given width, which must overlap by at least `RUN_OVERLAP`.

    Columns: ``*RECORD_KEY, rule, frame, start_pos, length, label, flags, first_anchor, last_anchor``.
    ``length`` is in tokens, ``label`` is the first token's label, and positions are 1-based.
    """
    finders = [_RunFinder(rule, coder) for rule in rules]

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in coder.encode(batches, "bases"):
            valid_mask = encoded.leading(width) & (encoded.codes != 0)
            for finder in finders:
                yield from (
                    finder.pieces(encoded, valid_mask, offset)
                    for offset in range(finder.rule.step)
                )

    segments = tiles.select(*RECORD_KEY, "tile_start", "bases").mapInArrow(
        find_segments, _PIECE_SCHEMA
    )
    # Runs inside a tile are already complete, so partition them by tile to keep them out of the per-record task.
    partition_keys = [*RECORD_KEY, "rule", "frame", "own_tile"]
    window = Window.partitionBy(*partition_keys).orderBy("start_pos")
    min_lengths = collection_literal(
        {rule.name: rule.min_length for rule in rules}, "map<string, int>"
    )
    return (
        segments.withColumn("own_tile", when(~col("at_edge"), col("tile_start")))
        .withColumn(
            "opens_at",
            when(~lag("goes_on", default=False).over(window), col("start_pos")),
        )
        .withColumn("run_start", F.max("opens_at").over(window))
        .groupBy(*partition_keys, "run_start")
        .agg(
            F.sum("length").alias("length"),
            get(
                collection_literal(coder.labels, "array<string>"),
                min_by("code", "start_pos"),
            ).alias("label"),
            bit_or("flags").alias("flags"),
            F.min("first_anchor").alias("first_anchor"),
            F.max("last_anchor").alias("last_anchor"),
        )
        .filter(col("length") >= min_lengths[col("rule")])
        .withColumnRenamed("run_start", "start_pos")
        .drop("own_tile")
    )
