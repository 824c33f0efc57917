"""Split each record's sequence into overlapping tiles of bounded length, regardless of line width.

A line's offset within its record depends on all preceding lines, but a whole file or chromosome is too
large for one task. Offsets are therefore computed with a two-level prefix sum: first within blocks of
lines, then over one summary row per block.

This shuffles the sequence text twice. Persist the output of `tile_table` to pay that cost only
once: it can replace the lines in any operator that uses them only for tiling.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lag,
    least,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    when,
    zeroifnull,
)

from strandwatch.functions.dna import is_header, pieces, remove_whitespace
from strandwatch.functions.general import floor_div
from strandwatch.operators.sequences.records import BLOCK_LINES, RECORD_KEY

# Lines longer than this many bytes, such as unwrapped chromosomes, are shuffled separately from their block.
OVERSIZED_LINE_LENGTH = 2**16
# Sentinel ``start`` value for rows partitioned with their block. Oversized lines use their line number.
BLOCK_START = -(2**63)
_BLOCK_KEY = ["file_id", "block", "start"]
# Overlap between stored tiles, in bases: enough for a 100-residue peptide, with under 2% overhead.
STORED_OVERLAP = 300


def _merge_adjacent_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the bases of adjacent rows with consecutive line numbers, as a map-side combiner.

    Row order does not affect correctness. Rows usually arrive in file order, which leaves few to sort.
    """
    for batch in filter(len, batches):
        file_diff, block_diff, line_diff = (
            np.diff(batch[name]) for name in ("file_id", "block", "line_no")
        )
        is_regular = ~np.asarray(batch["is_heavy"])
        is_sequence = np.asarray(batch["header"].is_null())
        can_merge = (
            (file_diff == 0)
            & (block_diff == 0)
            & (line_diff == 1)
            & is_sequence[1:]
            & is_regular[1:]
            & is_regular[:-1]
        )
        bounds = np.flatnonzero(np.concatenate([[True], ~can_merge, [True]]))
        grouped_bases = pa.ListArray.from_arrays(bounds, batch["bases"])
        merged_bases = pc.binary_join(grouped_bases, pa.scalar("", batch["bases"].type))
        yield batch.drop_columns("bases").take(bounds[:-1]).append_column(
            "bases", merged_bases
        )


def _group_into_blocks(
    lines: DataFrame, block_lines: int, oversized_length: int
) -> DataFrame:
    """Repartition lines by block. An oversized line gets its own key and leaves a placeholder with its ``size``."""
    line = col("line")
    annotated = lines.select(
        "file_id",
        "line_no",
        floor_div("line_no", block_lines).alias("block"),
        when(is_header(line), col("line_no")).alias("header"),
        (octet_length(line) > oversized_length).alias("is_heavy"),
        when(is_header(line), "").otherwise(remove_whitespace(line)).alias("bases"),
    )
    block_start = lit(BLOCK_START)
    start_keys = when(col("is_heavy"), array(block_start, "line_no")).otherwise(
        array(block_start)
    )
    is_placeholder = col("is_heavy") & (col("start") == block_start)
    return (
        annotated.mapInArrow(_merge_adjacent_lines, annotated.schema)
        .withColumn("start", explode(start_keys))
        .withColumns(
            {
                "size": when(is_placeholder, length("bases")),
                "bases": when(~is_placeholder, col("bases")),
            }
        )
        # Shuffling here lets the blocks and their summaries share one scan, as long as both use all columns.
        .repartition(*_BLOCK_KEY)
        .withColumn("size", coalesce("size", length("bases")))
    )


def _records_at_block_starts(prefix_sums: DataFrame) -> DataFrame:
    """Return the current record and its cumulative length at the start of each block and oversized line."""
    file_window = Window.partitionBy("file_id").orderBy("block", "start")
    record_window = Window.partitionBy("file_id", "header").orderBy("block", "start")
    # A block whose first line is oversized starts at the same offset as that line.
    block_start_key = when(col("open_block") < col("block"), BLOCK_START).otherwise(
        col("start")
    )
    return (
        prefix_sums.filter(col("stretch").isNotNull())
        .groupBy("file_id", "block", col("stretch").alias("start"))
        .agg(
            F.max("header").alias("header"),
            least(max_by("end", "line_no"), F.sum("size")).alias("added"),
        )
        .withColumn("header", F.max("header").over(file_window))
        .withColumn("length", F.sum("added").over(record_window))
        .select(
            *_BLOCK_KEY,
            *(
                lag(name).over(file_window).alias(f"open_{name}")
                for name in ("block", "header", "length")
            ),
        )
        .filter(col("open_header").isNotNull())
        .withColumn("start", explode(array_distinct(array("start", block_start_key))))
    )


def locate_bases(
    lines: DataFrame,
    block_lines: int = BLOCK_LINES,
    oversized_length: int = OVERSIZED_LINE_LENGTH,
) -> DataFrame:
    """Return ``*RECORD_KEY, offset, bases``: fragments of whole lines with their zero-based offset in the record."""
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = col("header")
    size = col("size")
    running_size = col("passed")
    last_placeholder = F.max(
        when(col("bases").isNull(), col("line_no")).otherwise(BLOCK_START)
    ).over(running_window)
    prefix_sums = _group_into_blocks(lines, block_lines, oversized_length).withColumn(
        "passed", F.sum(size).over(running_window)
    )
    prefix_sums = prefix_sums.withColumns(
        {
            "header": F.max(header).over(running_window),
            # Base count since the latest header, or since the start of the window partition if there is none.
            "end": running_size
            - zeroifnull(
                F.max(when(header.isNotNull(), running_size - size)).over(
                    running_window
                )
            ),
            # Blocks are summarised in segments, each from the block start or a placeholder to the next placeholder.
            "stretch": when(col("start") == BLOCK_START, last_placeholder),
        }
    )
    preceding_length = when(header.isNull(), col("open_length")).otherwise(0)
    return (
        prefix_sums.filter(col("bases") != "")
        .join(_records_at_block_starts(prefix_sums), _BLOCK_KEY, "left")
        .select(
            "file_id",
            coalesce(header, "open_header").alias("header_line_no"),
            (preceding_length + col("end") - size).alias("offset"),
            "bases",
        )
        .filter(col("file_id").isNotNull() & col("header_line_no").isNotNull())
    )


def _assemble_tiles(fragments: DataFrame, width: int, overlap: int) -> DataFrame:
    """Group ``*RECORD_KEY, offset, bases`` fragments by the tiles they overlap and concatenate them in order."""
    exploded_pieces = posexplode(pieces(col("bases"), width)).alias("piece_no", "piece")
    offset = col("offset")
    tile_start = col("tile_start")
    first_tile = floor_div(greatest(offset - overlap, lit(0)), width) * width
    tile_starts = sequence(
        first_tile, offset + length("piece") - 1, lit(width).cast("long")
    )
    n_skipped = greatest(tile_start - offset, lit(0))
    clipped_piece = substr(
        "piece", n_skipped + 1, tile_start + width + overlap - offset - n_skipped
    )
    sorted_pieces = sort_array(
        collect_list(struct(offset, clipped_piece.alias("text")))
    )
    return (
        fragments.select("*", exploded_pieces)
        .withColumn("offset", offset + col("piece_no").cast("long") * width)
        .withColumn("tile_start", explode(tile_starts))
        .groupBy(*RECORD_KEY, "tile_start")
        .agg(concat_ws("", sorted_pieces["text"]).alias("bases"))
    )


def _retile(stored_tiles: DataFrame, width: int, overlap: int) -> DataFrame:
    """Resize tiles from `tile_table`. Needs one shuffle unless every new tile fits within a stored tile."""
    layout = stored_tiles.schema["bases"].metadata
    if "width" not in layout:
        raise ValueError(
            "these tiles don't say how they were cut; make them with tile_table"
        )
    if layout["width"] % width or layout["overlap"] < overlap:
        trimmed_bases = substring("bases", 1, layout["width"]).alias("bases")
        return _assemble_tiles(
            stored_tiles.select(
                *RECORD_KEY, col("tile_start").alias("offset"), trimmed_bases
            ),
            width,
            overlap,
        )
    if layout["width"] == width:
        return stored_tiles.withColumn("bases", substring("bases", 1, width + overlap))
    subtiles = stored_tiles.select(
        *RECORD_KEY,
        "tile_start",
        posexplode(pieces(col("bases"), width, overlap)).alias("n", "piece"),
    )
    return subtiles.filter(col("n") < layout["width"] // width).select(
        *RECORD_KEY,
        (col("tile_start") + col("n") * width).alias("tile_start"),
        col("piece").alias("bases"),
    )


def tile_records(
    lines: DataFrame,
    width: int,
    overlap: int,
    block_lines: int = BLOCK_LINES,
    oversized_length: int = OVERSIZED_LINE_LENGTH,
) -> DataFrame:
    """Split each record's sequence every ``width`` bases, returning ``*RECORD_KEY, tile_start, bases``.

    ``tile_start`` is the tile's zero-based offset. A tile owns the features that start in its first ``width``
    bases, and includes ``overlap`` extra bases to cover those that cross the boundary. Passing the output of
    `tile_table` gives the same tiles as passing its source lines.
    """
    if "tile_start" in lines.columns:
        return _retile(lines, width, overlap)
    return _assemble_tiles(
        locate_bases(lines, block_lines, oversized_length), width, overlap
    )


@dataclass(frozen=True)
class Tiling:
    """Settings for partitioning sequences across tasks. Exact results never depend on them."""

    width: int = 18_000
    block_lines: int = BLOCK_LINES
    heavy_line: int = OVERSIZED_LINE_LENGTH

    def __post_init__(self) -> None:
        if self.width <= 0 or self.width % 3:
            raise ValueError(
                f"every tile must start in frame 1, which a width of {self.width} doesn't allow"
            )

    def in_multiples_of(self, unit: int) -> "Tiling":
        """Return a copy with the width rounded up to a multiple of ``unit``, so that no unit spans two tiles."""
        return replace(self, width=self.width + -self.width % unit)

    def tiles(self, lines: DataFrame, overlap: int) -> DataFrame:
        return tile_records(
            lines, self.width, overlap, self.block_lines, self.heavy_line
        )


def tile_table(
    lines: DataFrame, tiling: Tiling = Tiling(), overlap: int = STORED_OVERLAP
) -> DataFrame:
    """Build tiles for storage, recording their width and overlap in column metadata, which Parquet preserves."""
    return tiling.tiles(lines, overlap).withMetadata(
        "bases", {"width": tiling.width, "overlap": overlap}
    )


def record_lengths(tiles: DataFrame) -> DataFrame:
    """Return ``*RECORD_KEY, n_bases`` for each record that has tiles."""
    return tiles.groupBy(*RECORD_KEY).agg(
        F.max(col("tile_start") + length("bases")).alias("n_bases")
    )
