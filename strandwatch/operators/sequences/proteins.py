"""Protein translation, peptide search and peptide counting."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    left,
    lit,
    octet_length,
    sequence,
    startswith,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
)

from strandwatch.functions.dna import ascii_slice, to_upper
from strandwatch.functions.general import floor_div, collection_literal
from strandwatch.functions.genetic_code import RESIDUES, STOP_NAME
from strandwatch.functions.triplet_coder import TripletCoder
from strandwatch.operators.scaling import SKETCH_BITS, merge_group_key
from strandwatch.operators.sequences.codon_tables import GeneticCode
from strandwatch.operators.sequences.records import RECORD_KEY
from strandwatch.operators.sequences.tallies import split_long_lines
from strandwatch.operators.sequences.tiles import Tiling
from strandwatch.operators.sequences.usage import with_organism
from strandwatch.operators.spectra import occurrence_spectrum

PEPTIDE_LENGTH = 8
SEED_LENGTH = 4


def get_codon_symbols(code: GeneticCode, *, stops: bool = True) -> dict[str, str]:
    """Map each codon to a single ASCII character. Only stops may have any other symbol, which becomes ``*``."""
    symbols = {}
    for codon, (name, symbol) in code.items():
        is_ascii_char = len(symbol) == 1 and symbol.isascii()
        if not is_ascii_char and name != STOP_NAME:
            raise ValueError(
                f"the symbol of {name} must be one ASCII character, not {symbol!r}"
            )
        if stops or name != STOP_NAME:
            symbols[codon] = symbol if is_ascii_char else "*"
    return symbols


def _pack_digits(digits: np.ndarray, length: int, radix: int) -> np.ndarray:
    """Pack each sliding window of ``length`` digits into an integer in base ``radix``."""
    packed = np.zeros(len(digits) - length + 1, np.int64)
    for offset in range(length):
        packed *= radix
        packed += digits[offset : offset + len(packed)]
    return packed


def translate_frames(
    sequences: DataFrame, symbols: dict[str, str], miss: str
) -> DataFrame:
    """Replace ``bases`` with ``frame, protein``, using one byte per complete triplet and dropping empty frames."""
    coder = TripletCoder.of_labels(symbols)
    symbol_lookup = coder.table(ord, ord(miss), np.uint8)

    def translate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in coder.encode(batches, "bases"):
            is_complete = encoded.leading(encoded.lengths - 2)
            for frame_offset in range(3):
                sizes = np.maximum(encoded.lengths - frame_offset, 0) // 3
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                residues = symbol_lookup.take(
                    encoded.codes[frame_offset::3][is_complete[frame_offset::3]]
                )
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(residues)]
                rows = encoded.rows.append_column(
                    "frame", pa.array(np.full(len(sizes), frame_offset + 1, np.int32))
                )
                rows = rows.append_column(
                    "protein", pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
                )
                yield rows.filter(sizes > 0)

    return sequences.mapInArrow(
        translate_batches,
        f"{sequences.drop('bases').schema.toDDL()}, frame int, protein binary",
    )


def translate_records(
    lines: DataFrame, code: GeneticCode, line_width: int = 60, tiling: Tiling = Tiling()
) -> DataFrame:
    """Translate each record in all three forward frames, wrapped at ``line_width``, with X for unknown codons.

    Columns: ``*RECORD_KEY, frame, chunk_no, residues``.
    """
    tiles = tiling.in_multiples_of(3 * line_width).tiles(lines, overlap=2)
    position = col("position")
    return (
        translate_frames(tiles, get_codon_symbols(code), miss="X")
        .withColumn(
            "position",
            explode(sequence(lit(1), octet_length("protein"), lit(line_width))),
        )
        .select(
            *RECORD_KEY,
            "frame",
            (
                floor_div(col("tile_start") + 3 * (position - 1), 3 * line_width) + 1
            ).alias("chunk_no"),
            ascii_slice(col("protein"), position, line_width).alias("residues"),
        )
    )


def _candidate_seed_positions(protein: Column, seeds: Iterable[str]) -> Column:
    """Return the positions where a seed may start, using a 2^20-bit bitmap regardless of the number of seeds."""

    def encode_seed(seed: str, pad_char: str) -> int:
        return reduce(
            lambda acc, letter: acc * 32 + ord(letter) % 32,
            seed.ljust(SEED_LENGTH, pad_char),
            0,
        )

    is_seed = np.zeros(32**SEED_LENGTH, bool)
    for seed in seeds:
        is_seed[encode_seed(seed, "\x00") : encode_seed(seed, "\x1f") + 1] = True
    seed_bitmap = np.packbits(is_seed)

    @arrow_udf("array<int>")
    def find_seed_positions(proteins: pa.Array) -> pa.Array:
        residues = np.frombuffer(
            b"".join([*proteins.to_pylist(), bytes(SEED_LENGTH - 1)]), np.uint8
        )
        match_indices = np.flatnonzero(
            np.unpackbits(seed_bitmap).take(
                _pack_digits(residues % 32, SEED_LENGTH, 32)
            )
        )
        protein_starts = np.concatenate([[0], np.cumsum(pc.binary_length(proteins))])
        offsets = np.searchsorted(match_indices, protein_starts)
        positions = match_indices - np.repeat(protein_starts[:-1], np.diff(offsets)) + 1
        return pa.ListArray.from_arrays(offsets, positions.astype(np.int32))

    return find_seed_positions(protein)


def search_peptides(
    lines: DataFrame, code: GeneticCode, probes: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return ``probe_id, *RECORD_KEY, start_pos, frame`` for every probe match in a translated forward frame.

    A probe's seed is its first `SEED_LENGTH` residues. Only positions that match a seed are exploded into rows.
    These are equi-joined to the probes on the seed, which Spark runs as a broadcast join if the probe table is small.
    """
    valid_probes = probes.select("probe_id", to_upper(trim("peptide")).alias("peptide"))
    valid_probes = valid_probes.filter(col("peptide").rlike(rf"\A[{RESIDUES}]++\z"))
    valid_probes = valid_probes.withColumn("seed", substring("peptide", 1, SEED_LENGTH))
    # Safe to collect to the driver: the alphabet allows fewer than 170,000 distinct seeds.
    max_length, seeds = valid_probes.agg(
        F.max(F.length("peptide")), collect_set("seed")
    ).first()
    max_length = max_length or 1
    position = col("position")

    candidates = (
        translate_frames(
            tiling.tiles(lines, overlap=3 * max_length - 1),
            get_codon_symbols(code),
            miss=" ",
        )
        .withColumn(
            "position", explode(_candidate_seed_positions(col("protein"), seeds))
        )
        .filter(position <= tiling.width // 3)
        .select(
            *RECORD_KEY,
            (col("tile_start") + col("frame") + 3 * (position - 1)).alias("start_pos"),
            "frame",
            ascii_slice(col("protein"), position, max_length).alias("onward"),
        )
        .withColumn(
            "seed_length",
            explode(collection_literal(sorted(set(map(len, seeds))), "array<int>")),
        )
        .filter(col("seed_length") <= F.length("onward"))
        .withColumn("seed", left("onward", "seed_length"))
    )
    hits = candidates.join(valid_probes, "seed").filter(startswith("onward", "peptide"))
    return hits.select("probe_id", *RECORD_KEY, "start_pos", "frame")


def _frame_peptides(sequences: DataFrame, code: GeneticCode, length: int) -> DataFrame:
    """Return the same peptides as `extract_peptides`, as one array per sequence and frame."""
    symbols = get_codon_symbols(code, stops=False)
    coder = TripletCoder.of_labels(symbols)
    if len(coder.labels) ** length >= 2**63:
        raise ValueError(f"peptides of {length} residues don't fit into 64 bits")

    def encode_peptides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in coder.encode(batches, "bases"):
            for frame_offset in range(3):
                residues = np.pad(encoded.codes[frame_offset::3], (0, length - 1))
                valid_starts = np.flatnonzero(
                    _pack_digits(residues == 0, length, 1) == 0
                )
                offsets = np.searchsorted(
                    valid_starts, [*encoded.starts // 3, len(residues)]
                )
                peptide_codes = _pack_digits(residues, length, len(coder.labels))[
                    valid_starts
                ]
                yield encoded.rows.append_column(
                    "peptide", pa.ListArray.from_arrays(offsets, peptide_codes)
                )

    return sequences.mapInArrow(
        encode_peptides,
        f"{sequences.drop('bases').schema.toDDL()}, peptide array<bigint>",
    )


def extract_peptides(sequences: DataFrame, code: GeneticCode, length: int) -> DataFrame:
    """Replace ``bases`` with one row per ``peptide``: ``length`` consecutive residues with no unknown or stop codon.

    Each peptide is encoded as an integer with one digit per residue, which is collision-free and fast to group by.
    """
    return _frame_peptides(sequences, code, length).withColumn(
        "peptide", explode("peptide")
    )


def peptide_spectrum(
    lines: DataFrame,
    code: GeneticCode,
    length: int = PEPTIDE_LENGTH,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``occurrences, n_peptides``: the exact number of distinct peptides for each occurrence count.

    Almost every base can start a distinct peptide, so the input size is measured first to scale the number of tasks.
    """
    sequence_column = "bases" if "tile_start" in lines.columns else "line"
    n_bases = lines.agg(F.sum(octet_length(sequence_column))).first()[0] or 0
    radix = len(set(get_codon_symbols(code, stops=False).values())) + 1
    encoded_peptides = _frame_peptides(
        tiling.tiles(lines, overlap=3 * length - 1), code, length
    )
    spectrum = occurrence_spectrum(
        encoded_peptides, "peptide", (radix**length).bit_length(), n_bases
    )
    return spectrum.withColumnRenamed("n_distinct", "n_peptides")


def estimate_distinct_peptides(
    lines: DataFrame, files: DataFrame, code: GeneticCode, length: int = PEPTIDE_LENGTH
) -> DataFrame:
    """Return total and approximate distinct peptide counts per organism, excluding peptides that span lines.

    Only sketches are shuffled. A theta sketch depends only on the set of peptides, so row order and
    duplicates don't affect the estimate.
    """
    sequences = with_organism(split_long_lines(lines, 3 * length - 1), files).select(
        "organism", "bases"
    )
    return (
        extract_peptides(sequences, code, length)
        .groupBy("organism", merge_group_key())
        .agg(
            count("*").alias("n"),
            theta_sketch_agg("peptide", SKETCH_BITS).alias("sketch"),
        )
        .groupBy("organism")
        .agg(
            F.sum("n").alias("n_occurrences"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "n_distinct"
            ),
        )
    )
