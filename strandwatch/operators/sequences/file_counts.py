"""Counts for each FASTA file. Headers are skipped and frames restart on every line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    length,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from strandwatch.functions.dna import FRAME_COLUMNS, FRAMES, sum_frame_counts
from strandwatch.functions.general import sum_if
from strandwatch.functions.genetic_code import STANDARD_CODE_FILE
from strandwatch.functions.triplet_coder import TripletCoder
from strandwatch.operators.sequences.codon_tables import (
    GeneticCode,
    codon_dictionaries,
    find_valid_code_files,
)
from strandwatch.operators.sequences.frames import count_triplets, drop_headers
from strandwatch.operators.sequences.tallies import sum_frames, count_partial_from_lines

# IUPAC nucleotide and ambiguity codes. Uppercase and lowercase together give 32,768 possible triplets.
IUPAC_LETTERS = "ACGTURYSWKMBDHVN"
NON_IUPAC_PATTERN = f"[^{IUPAC_LETTERS}{IUPAC_LETTERS.lower()}]"
TOKEN_CLASSES = ("matched", "short", "unknown", "masked", "other")


def build_amino_acid_coder(code: GeneticCode) -> TripletCoder:
    """Build a coder that labels each codon with the name of its amino acid."""
    return TripletCoder.of_labels(
        {codon: amino_acid.name for codon, amino_acid in code.items()}
    )


def count_by_file(
    lines: DataFrame, code: GeneticCode, keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return ``*keys, amino_acid, rf1, rf2, rf3``, using the same genetic code for every file."""
    partial_counts = count_partial_from_lines(lines, keys, build_amino_acid_coder(code))
    return partial_counts.groupBy(*keys, col("label").alias("amino_acid")).agg(
        *sum_frames()
    )


def _with_code_file(rows: DataFrame, files: DataFrame, default: str) -> DataFrame:
    joined = rows.join(files.select("file_id", "code_file"), "file_id", "left")
    return joined.fillna({"code_file": default})


def _count_non_iupac_triplets(lines: DataFrame) -> DataFrame:
    """Return partial counts ``file_id, codon, rf1, rf2, rf3`` of the triplets matching `NON_IUPAC_PATTERN`."""
    counts = count_triplets(
        drop_headers(lines).filter(col("line").rlike(NON_IUPAC_PATTERN)), by=["file_id"]
    )
    frame_columns = (
        when(col("frame") == frame, col("n")).otherwise(0) for frame in FRAMES
    )
    return counts.filter(col("codon").rlike(NON_IUPAC_PATTERN)).select(
        "file_id", "codon", *frame_columns
    )


def count_with_registered_codes(
    lines: DataFrame,
    files: DataFrame,
    code_lines: DataFrame,
    default: str = STANDARD_CODE_FILE,
) -> DataFrame:
    """Return ``file_id, amino_acid, code_file, rf1, rf2, rf3``, using each file's registered codon table.

    Codons are counted before they are translated, so the file registry is joined to counts, not to lines.
    If any table has a codon with a non-IUPAC character, triplets with such characters are counted in a second pass.
    """
    dictionaries = codon_dictionaries(code_lines)
    triplets = dictionaries.filter(length("codon") == 3)
    is_non_iupac = col("codon").rlike(NON_IUPAC_PATTERN)
    codons, has_non_iupac = triplets.agg(
        collect_set(when(~is_non_iupac, col("codon"))), bool_or(is_non_iupac)
    ).first()
    partial_counts = count_partial_from_lines(
        lines, ["file_id"], TripletCoder("".join(codons), dict(zip(codons, codons)).get)
    )
    if has_non_iupac:
        partial_counts = partial_counts.union(_count_non_iupac_triplets(lines))
    return (
        _with_code_file(
            partial_counts.withColumnRenamed("label", "codon"), files, default
        )
        .join(dictionaries, ["code_file", "codon"])
        .groupBy("file_id", "amino_acid", "code_file")
        .agg(*sum_frames())
    )


def files_without_code(
    lines: DataFrame,
    files: DataFrame,
    code_lines: DataFrame,
    default: str = STANDARD_CODE_FILE,
) -> DataFrame:
    """Return ``file_id, code_file, reason`` for files whose codon table is ``unknown`` or ``unusable``."""
    known_code_files = code_lines.select(
        "code_file", lit("unusable").alias("reason")
    ).distinct()
    return (
        _with_code_file(lines.select("file_id").distinct(), files, default)
        .join(find_valid_code_files(code_lines), "code_file", "left_anti")
        .join(known_code_files, "code_file", "left")
        .select(
            "file_id", "code_file", coalesce("reason", lit("unknown")).alias("reason")
        )
    )


def audit_tokens(lines: DataFrame, code: GeneticCode) -> DataFrame:
    """Count matched tokens, and skipped tokens by reason, per file and frame."""

    def classify_token(token: str) -> str:
        if token in code:
            return "matched"
        if len(token) < 3:
            return "short"
        if "N" in token or "n" in token:
            return "unknown"
        return (
            "masked"
            if set(token) <= set("ACGTacgt") and not token.isupper()
            else "other"
        )

    partial_counts = count_partial_from_lines(
        lines, ["file_id"], TripletCoder("ACGTNacgtn", classify_token, code)
    )
    class_counts = [
        sum_if(col("label") == name, "n").alias(f"n_{name}") for name in TOKEN_CLASSES
    ]
    return (
        partial_counts.select(
            "file_id", "label", posexplode(array(*FRAME_COLUMNS)).alias("skip", "n")
        )
        .filter(col("n") > 0)
        .groupBy("file_id", (col("skip") + 1).alias("frame"))
        .agg(F.sum("n").alias("n_tokens"), *class_counts)
    )


def frame_bias(counts: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square statistic of amino acid against reading frame for each file in `count_by_file`.

    The statistic equals N * (sum of observed^2 / (row total * column total) - 1), which a single
    aggregation can compute without joining the totals back to the cells.
    """
    file_stats = counts.groupBy("file_id").agg(
        count("*").alias("n_names"),
        *sum_frames(),
        *(
            F.sum(F.pow(name, 2) / sum_frame_counts()).alias(f"{name}_squares")
            for name in FRAME_COLUMNS
        ),
    )
    n_frames = sum((col(name) > 0).cast("int") for name in FRAME_COLUMNS)
    degrees_of_freedom = ((col("n_names") - 1) * (n_frames - 1)).cast("int")
    ratio = sum(
        zeroifnull(try_divide(f"{name}_squares", name)) for name in FRAME_COLUMNS
    )
    chi_square = sum_frame_counts() * greatest(ratio - 1, lit(0.0))
    return file_stats.select(
        "file_id",
        sum_frame_counts().alias("n_codons"),
        degrees_of_freedom.alias("degrees"),
        when(degrees_of_freedom > 0, chi_square).alias("chi_square"),
    )
