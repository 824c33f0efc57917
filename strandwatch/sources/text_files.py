"""Text inputs: FASTA files, codon table files and folders of log files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    split,
    when,
    xxhash64,
)

from strandwatch.operators.sequences.codon_tables import (
    find_malformed_code_lines,
    parse_codons,
)
from strandwatch.operators.sequences.frames import drop_headers
from strandwatch.sources.storage import materialize
from strandwatch.sources.tables import file_stream_options

LINE_BREAK = r"\r\n|\r|\n"


def read_sequence_lines(
    spark: SparkSession, path: str, *, compat: bool = False
) -> DataFrame:
    """Read the FASTA files under a path into a ``line`` column. Headers are skipped unless ``compat`` is set."""
    lines_df = spark.read.text(path).select(make_valid_utf8("value").alias("line"))
    return lines_df if compat else drop_headers(lines_df)


def read_fasta_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of any size as ``file_id, file_path, line_no, line`` for the record operators.

    Large files are read in splits. Lines are numbered within each split, then offset by the cumulative
    line count of the preceding splits. ``file_id`` is a hash of the path.
    """
    split_keys = ["file_path", "file_block_start"]
    # Materialize first, because row IDs depend on how this particular scan assigns splits to tasks.
    lines_df = materialize(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in split_keys),
            monotonically_increasing_id().alias("row_id"),
            make_valid_utf8("value").alias("line"),
        )
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("row_id").alias("last_id"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(cumulative_window) - col("last_id")).alias("shift"),
        )
    )
    file_id = xxhash64("file_path").alias("file_id")
    line_no = (col("row_id") + col("shift")).alias("line_no")
    return lines_df.join(offsets_df, split_keys, "left").select(
        file_id, "file_path", line_no, "line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read small text files, such as codon tables and reports, as ``file_path, line_no, line``."""
    files_df = spark.read.text(path, wholetext=True)
    lines_df = files_df.select(
        "_metadata.file_path", posexplode(split("value", LINE_BREAK))
    )
    return lines_df.select(
        "file_path",
        (col("pos") + 1).cast("long").alias("line_no"),
        lines_df.col.alias("line"),
    )


def read_codon_table(
    spark: SparkSession, path: str, *, compat: bool = False
) -> DataFrame:
    """Read a codon table file and parse its codons with `parse_codons`.

    Raises ``ValueError`` if a non-blank line has fewer than three fields.
    """
    lines_df = read_numbered_lines(spark, path).withColumnRenamed(
        "file_path", "code_file"
    )
    bad_row = find_malformed_code_lines(lines_df, compat=compat).first()
    if bad_row:
        raise ValueError(
            f"{bad_row.code_file}, line {bad_row.line_no}: fewer than three fields in {bad_row.line!r}"
        )
    return parse_codons(lines_df, compat=compat)


def watch_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text files that arrive in a folder or its subfolders into a ``line`` column.

    Each file is read once, so it must be complete when it appears: write it elsewhere and move it in.
    """
    reader = spark.readStream.options(
        lineSep="\n", recursiveFileLookup=True, **file_stream_options(spark)
    )
    line = make_valid_utf8("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return reader.text(folder).select(line_without_cr.alias("line"))
