"""Per-record sequence features: gaps, amino acid repeats, stop codons and GC content."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
)

from strandwatch.functions.dna import FRAME_COLUMNS, FRAMES, sum_frame_counts
from strandwatch.functions.general import collection_literal, sum_if
from strandwatch.functions.genetic_code import STOP_CODONS, STOP_NAME
from strandwatch.functions.triplet_coder import TripletCoder
from strandwatch.operators.sequences.codon_tables import GeneticCode
from strandwatch.operators.sequences.records import BLOCK_LINES, RECORD_KEY
from strandwatch.operators.sequences.runs import RUN_OVERLAP, RunRule, find_runs
from strandwatch.operators.sequences.tallies import count_partial
from strandwatch.operators.sequences.tiles import Tiling, tile_records


def sequence_gaps(
    lines: DataFrame, min_bases: int = 10, tiling: Tiling = Tiling()
) -> DataFrame:
    """Find maximal runs of N or n, and flag those at either end of their sequence."""

    def get_label(token: str) -> str | None:
        if token[0] not in "Nn":
            return None
        return "last base" if len(token) == 1 else "unknown"

    rule = RunRule(
        flags=lambda label: int(label == "last base"), min_length=min_bases, step=1
    )
    gaps = find_runs(
        tiling.tiles(lines, RUN_OVERLAP),
        tiling.width,
        TripletCoder("Nn", get_label),
        [rule],
    )
    return gaps.select(
        *RECORD_KEY,
        "start_pos",
        (col("start_pos") + col("length") - 1).alias("end_pos"),
        col("length").alias("n_bases"),
        ((col("start_pos") == 1) | (col("flags") != 0)).alias("at_edge"),
    )


def amino_acid_repeats(
    lines: DataFrame, code: GeneticCode, min_codons: int = 10, tiling: Tiling = Tiling()
) -> DataFrame:
    """Find maximal runs of a single amino acid in any forward frame, and count the distinct codons in each."""
    amino_acids = {
        codon: amino_acid.name
        for codon, amino_acid in code.items()
        if amino_acid.name != STOP_NAME
    }
    synonyms = defaultdict(list)
    for codon, name in amino_acids.items():
        synonyms[name].append(codon)
    rule = RunRule(
        joins=lambda previous, current: amino_acids[previous] == amino_acids[current],
        flags=lambda codon: 1 << synonyms[amino_acids[codon]].index(codon),
        min_length=min_codons,
    )
    repeats = find_runs(
        tiling.tiles(lines, RUN_OVERLAP),
        tiling.width,
        TripletCoder.of_codons(amino_acids),
        [rule],
    )
    return repeats.select(
        *RECORD_KEY,
        "start_pos",
        "frame",
        collection_literal(amino_acids, "map<string, string>")[col("label")].alias(
            "amino_acid"
        ),
        col("length").alias("n_codons"),
        bit_count("flags").alias("n_distinct_codons"),
    )


def _track_label(token: str) -> str:
    if token in STOP_CODONS:
        return "stop"
    return "strong" if token[0] in "GCgc" else "weak" if token[0] in "ATat" else "other"


def stop_codon_track(
    lines: DataFrame,
    step: int = 500,
    steps_per_window: int = 2,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Compute per-frame stop codon counts and GC content in sliding windows over each record.

    Each base is counted once, in a bin of ``step`` bases. Bin counts are then summed into windows.
    """
    bins = tile_records(lines, step, overlap=2, block_lines=block_lines)
    bin_counts = count_partial(
        bins, [*RECORD_KEY, "tile_start"], TripletCoder("ACGTacgt", _track_label), step
    )

    start, label = col("tile_start"), col("label")
    window_offsets = sequence(
        greatest(start - (steps_per_window - 1) * step, lit(0)), start, lit(step)
    )
    # Convert bin-relative frames to record-relative frames, since a bin may not start at a multiple of 3.
    frame_counts = {
        f: get(array(*FRAME_COLUMNS), pmod(f - 1 - start, 3).cast("int"))
        for f in FRAMES
    }
    gc_share = try_divide(
        sum_if(label == "strong", sum_frame_counts()),
        sum_if(label != "other", sum_frame_counts()),
    )
    return (
        bin_counts.withColumn("before", explode(window_offsets))
        .groupBy(*RECORD_KEY, (col("before") + 1).alias("start_pos"))
        .agg(
            (F.min("before") + F.sum(sum_frame_counts())).alias("end_pos"),
            *(
                sum_if(label == "stop", count).alias(f"stops_rf{frame}")
                for frame, count in frame_counts.items()
            ),
            gc_share.alias("gc_share"),
        )
    )
