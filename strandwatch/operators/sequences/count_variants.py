"""Variants of the amino-acid count. Each scans the lines only once, including those that compare counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    rint,
    shiftrightunsigned,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from strandwatch.functions.dna import (
    FRAME_COLUMNS,
    FRAMES,
    count_lower_case,
    frame_at,
    is_header,
    reverse_complement,
    to_upper,
)
from strandwatch.functions.general import collection_literal, sum_if
from strandwatch.functions.genetic_code import STANDARD_CODE_FILE
from strandwatch.operators.sequences.codon_tables import (
    GeneticCode,
    codon_dictionaries,
    get_codon_dictionary,
    find_valid_code_files,
)
from strandwatch.operators.sequences.file_counts import build_amino_acid_coder
from strandwatch.operators.sequences.frames import (
    count_tokens,
    count_triplets,
    translate_codons,
    drop_headers,
)
from strandwatch.operators.sequences.tallies import (
    LONG_LINE_LENGTH,
    sum_frames,
    count_partial,
    count_partial_from_lines,
)
from strandwatch.operators.sequences.tiles import Tiling
from strandwatch.sources.storage import materialize


def six_frame_counts(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``strand, frame, amino_acid, n`` over the forward and reverse strands of the lines.

    The reverse strand holds the reverse complement of each triplet, in a frame determined by the line length.
    Its counts are therefore derived from the forward counts, without reverse-complementing the lines.
    """
    with_remainder = drop_headers(lines).withColumn("leftover", length("line") % 3)
    reverse_frame = frame_at(col("leftover") - col("frame") + 5)
    strands = stack(
        lit(2),
        lit("+"),
        "frame",
        "codon",
        lit("-"),
        reverse_frame,
        reverse_complement(col("codon")),
    )
    counts = count_triplets(with_remainder, by=["leftover"]).select(
        strands.alias("strand", "frame", "codon"), "n"
    )
    translated = translate_codons(counts, dictionary)
    return translated.groupBy("strand", "frame", "amino_acid").agg(
        F.sum("n").alias("n")
    )


def soft_mask_counts(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count uppercase, lowercase and mixed-case codon matches per amino acid and frame."""
    n_lowercase = count_lower_case(col("codon"))
    counts = count_triplets(drop_headers(lines))
    normalized = counts.withColumns(
        {"n_small": n_lowercase, "codon": to_upper(col("codon"))}
    )
    return (
        translate_codons(normalized, dictionary)
        .groupBy("amino_acid", "frame")
        .agg(
            sum_if(col("n_small") == 0, "n").alias("n_upper"),
            sum_if(col("n_small") == 3, "n").alias("n_lower"),
            sum_if(col("n_small").isin(1, 2), "n").alias("n_mixed"),
            (sum_if(col("n_small") > 0, "n") / F.sum("n")).alias("masked_share"),
        )
    )


def count_across_lines(
    lines: DataFrame, code: GeneticCode, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return wide-format counts with frames that span whole records instead of restarting on every line."""
    partial_counts = count_partial(
        tiling.tiles(lines, overlap=2),
        ["file_id"],
        build_amino_acid_coder(code),
        tiling.width,
    )
    return partial_counts.groupBy(col("label").alias("amino_acid")).agg(*sum_frames())


def compare_genetic_codes(
    lines: DataFrame, code_lines: DataFrame, baseline: str = STANDARD_CODE_FILE
) -> DataFrame:
    """Return counts per valid codon table and amino acid, with gains and losses relative to ``baseline``."""
    counts = materialize(
        count_triplets(drop_headers(lines)).groupBy("codon").agg(F.sum("n").alias("n"))
    )
    baseline_codons = get_codon_dictionary(code_lines, baseline).select(
        "codon", col("amino_acid").alias("standard_name")
    )
    table_counts = (
        codon_dictionaries(code_lines)
        .join(counts.join(baseline_codons, "codon", "left"), "codon")
        .groupBy("code_file", "amino_acid")
        .agg(
            F.sum("n").alias("n"),
            sum_if(col("amino_acid") == col("standard_name"), "n").alias("n_same"),
        )
    )
    # Report every baseline amino acid for every table, even if the table does not define it.
    totals = (
        counts.join(baseline_codons, "codon")
        .groupBy("standard_name")
        .agg(F.sum("n").alias("n"))
    )
    totals = totals.agg(collect_list(struct("standard_name", "n"))).scalar()
    baseline_counts = find_valid_code_files(code_lines).withColumn("totals", totals)
    return (
        baseline_counts.select(
            "code_file", inline("totals").alias("amino_acid", "standard_n")
        )
        .join(table_counts, ["code_file", "amino_acid"], "full")
        .fillna(0)
        .selectExpr(
            "code_file",
            "amino_acid",
            "n",
            "standard_n",
            "n - n_same n_gained",
            "standard_n - n_same n_lost",
        )
    )


def compare_compat_counts(
    lines: DataFrame, code_lines: DataFrame, code_file: str
) -> DataFrame:
    """Compare the corrected count with both jobs' ``compat`` mode counts, per amino acid and frame."""

    def get_tagged_dictionary(compat: bool) -> DataFrame:
        return get_codon_dictionary(code_lines, code_file, compat=compat).withColumn(
            "compat", lit(compat)
        )

    flagged = lines.withColumn("in_header", is_header(col("line")))
    tokens = count_tokens(flagged, by=["in_header"], prefixes=True)
    compat = col("compat")
    is_prefix = col("is_prefix")
    return (
        tokens.join(
            get_tagged_dictionary(True).union(get_tagged_dictionary(False)), "codon"
        )
        .filter(compat | ~(is_prefix | col("in_header")))
        .groupBy("amino_acid", "frame")
        .agg(
            sum_if(~compat, "n").alias("corrected_n"),
            sum_if(compat & ~is_prefix, "n").alias("frames_job_n"),
            sum_if(compat, "n").alias("report_job_n"),
        )
    )


def _is_sampled(fraction: float, seed: int) -> Column:
    """Return a deterministic sampling predicate that hashes the line's key, so task retries select the same lines."""
    line_hash = shiftrightunsigned(xxhash64(lit(seed), "file_id", "line_no"), 11)
    return line_hash < int(fraction * 2**53)


def estimate_counts_from_sample(
    lines: DataFrame, code: GeneticCode, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return ``amino_acid, frame, estimate, std_error`` from a Bernoulli sample of lines (Horvitz-Thompson)."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    is_split = octet_length("line") > LONG_LINE_LENGTH
    sampled_lines = lines.filter(_is_sampled(fraction, seed)).withColumn(
        "is_cut", is_split
    )
    # The standard error needs each line's squared count. Only lines that were split must be re-aggregated first.
    split_line_key = when(col("is_cut"), struct("file_id", "line_no")).alias("cut_line")
    sum_of_squares = when(col("cut_line").isNull(), F.sum(F.pow("n", 2))).otherwise(
        F.pow(F.sum("n"), 2)
    )
    moments = (
        count_partial_from_lines(
            sampled_lines,
            ["file_id", "line_no", "is_cut"],
            build_amino_acid_coder(code),
        )
        .select(
            split_line_key,
            "label",
            posexplode(array(*FRAME_COLUMNS)).alias("skip", "n"),
        )
        .groupBy(
            col("label").alias("amino_acid"),
            (col("skip") + 1).alias("frame"),
            "cut_line",
        )
        .agg(F.sum("n").alias("n"), sum_of_squares.alias("squares"))
        .drop("cut_line")
    )
    names = collection_literal(
        sorted({amino_acid.name for amino_acid in code.values()}), "array<string>"
    )
    zero_counts = lines.sparkSession.range(1, numPartitions=1).select(
        explode(names).alias("amino_acid")
    )
    zero_counts = zero_counts.select(
        "amino_acid", explode(lit(list(FRAMES))), lit(0), lit(0.0)
    )
    return (
        moments.union(zero_counts)
        .groupBy("amino_acid", "frame")
        .agg(
            rint(F.sum("n") / fraction).cast("long").alias("estimate"),
            sqrt(F.sum("squares") * (1 - fraction) / fraction**2).alias("std_error"),
        )
    )
