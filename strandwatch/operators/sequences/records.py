"""Index and validate FASTA records. A record is a header and its sequence lines, keyed by ``file_id, header_line_no``.

The input is skewed: one file may hold a third of all lines, so no file is sorted in a single task. Lines are
sorted within blocks, and each per-file task processes only one or two rows per block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from strandwatch.functions.dna import (
    count_letters,
    count_lower_case,
    is_blank,
    is_header,
    record_name,
)
from strandwatch.functions.general import floor_div
from strandwatch.operators.scaling import join_skewed, with_running_extreme
from strandwatch.sources.storage import materialize

RECORD_KEY = ("file_id", "header_line_no")
BLOCK_LINES = 2**14
# IUPAC nucleotide codes, including ambiguity codes.
SEQUENCE_LETTERS = "ACGTUNRYKMSWBDHV"


def index_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return one row per record with its name, length and base composition."""
    # Except for upper-case G and C, characters are counted after stripping A, C, G and T, which usually leaves nothing.
    line, non_acgt = col("line"), col("rest")
    metrics = {
        "n_lines": lit(1),
        "n_bases": F.length(line) - count_letters(non_acgt, " \t"),
        "n_gc": count_letters(line, "GC") + count_letters(non_acgt, "gc"),
        "n_unknown": count_letters(non_acgt, "Nn"),
        "n_masked": count_lower_case(non_acgt),
    }
    line_metrics = lines.withColumn(
        "rest", regexp_replace(line, "[ACGT]++", "")
    ).select(
        "file_id",
        "line_no",
        floor_div("line_no", block_lines).alias("block"),
        when(is_header(line), record_name(line)).alias("record_name"),
        *(
            when(is_header(line), 0).otherwise(metric).alias(name)
            for name, metric in metrics.items()
        ),
    )
    agg_exprs = [
        F.max("record_name").alias("record_name"),
        *(F.sum(name).alias(name) for name in metrics),
    ]

    last_header = F.max(when(col("record_name").isNotNull(), col("line_no")))
    block_window = Window.partitionBy("file_id", "block")
    partial_totals = (
        line_metrics.withColumn(
            "header", last_header.over(block_window.orderBy("line_no"))
        )
        .groupBy("file_id", "block", "header")
        .agg(*agg_exprs)
        # Only a block's first and last records can span blocks. The rest stay partitioned by block.
        .withColumn(
            "own_block",
            when(col("header") < F.max("header").over(block_window), col("block")),
        )
    )
    file_window = Window.partitionBy("file_id", "own_block").orderBy("block", "header")
    return (
        partial_totals.withColumn("header_line_no", F.max("header").over(file_window))
        .filter(col("header_line_no").isNotNull())
        .groupBy("file_id", "own_block", "header_line_no")
        .agg(*agg_exprs)
        .drop("own_block")
    )


def assembly_statistics(record_index: DataFrame) -> DataFrame:
    """Compute size and contiguity statistics per file from the output of `index_records`.

    The ``l50`` longest records cover half of a file's bases, and ``n50`` is the length of the shortest of them.
    Records are pre-aggregated by length, since n bases allow fewer than sqrt(2 n) + 1 distinct lengths.
    """
    length, n = col("n_bases"), col("n")
    file_window = Window.partitionBy("file_id")
    preceding = file_window.orderBy(length.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases_needed = floor_div(F.sum(length * n).over(file_window) + 1, 2) - zeroifnull(
        F.sum(length * n).over(preceding)
    )
    records_needed = when(col("lacking") > 0, least(n, ceil(col("lacking") / length)))
    return (
        record_index.groupBy("file_id", "n_bases")
        .agg(count("*").alias("n"))
        .withColumn("lacking", bases_needed)
        .groupBy("file_id")
        .agg(
            F.sum(n).alias("n_records"),
            F.sum(length * n).alias("n_bases"),
            F.max(length).alias("longest"),
            F.min(when(col("lacking") > 0, length)).alias("n50"),
            F.sum(records_needed).alias("l50"),
        )
    )


def _line_defects(line: Column) -> Column:
    """Return an array of line-level defects, or null in the common case of a line with only valid bases."""
    valid_letters = SEQUENCE_LETTERS + SEQUENCE_LETTERS.lower()
    sequence_defects = array(
        when(line.rlike(r"[ \t]"), "white_space"),
        when(line.rlike(rf"[^{valid_letters} \t]"), "bad_character"),
    )
    return (
        when(line.rlike(rf"\A[{valid_letters}]++\z"), None)
        .when(is_header(line), array(when(record_name(line) == "", "no_name")))
        .when(is_blank(line), array(lit("blank")))
        .otherwise(sequence_defects)
    )


def validate_fasta(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return ``file_id, line_no, defect`` for every defect that would shift reading frames or distort counts.

    The input is scanned once and materialized as a summary of a few bytes per line, which all checks reuse.
    """
    line, name = col("line"), col("name")
    line_summary = materialize(
        lines.select(
            "file_id",
            "line_no",
            when(is_header(line), record_name(line)).alias("name"),
            is_blank(line).alias("is_blank"),
            _line_defects(line).alias("defects"),
        )
    )
    line_defects = line_summary.select(
        "file_id", "line_no", explode("defects").alias("defect")
    )

    non_blank = line_summary.filter("NOT is_blank")
    header_line = when(name.isNotNull(), col("line_no"))
    record_defects = (
        with_running_extreme(
            non_blank,
            "header",
            header_line,
            keys=["file_id"],
            order="line_no",
            block_size=block_lines,
        )
        .groupBy("file_id", coalesce("header", "line_no"))
        .agg(
            when(F.max("header").isNull(), "no_header").when(
                count("*") == 1, "empty_record"
            )
        )
    )

    headers = line_summary.filter(name != "")
    name_usage = headers.groupBy("file_id", "name").agg(
        F.min("line_no").alias("first_use"), count("*").alias("n_uses")
    )
    duplicate_names = (
        join_skewed(headers, name_usage.filter("n_uses > 1"), ["file_id", "name"])
        .filter("line_no > first_use")
        .select("file_id", "line_no", lit("repeated_name"))
    )
    return (
        line_defects.union(record_defects)
        .union(duplicate_names)
        .filter(col("defect").isNotNull())
    )
