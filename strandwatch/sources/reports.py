"""Text outputs: the wide amino-acid report, the per-frame reports and protein FASTA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    right,
    rtrim,
    split,
    when,
)

from strandwatch.functions.dna import FRAME_COLUMNS, FRAMES
from strandwatch.operators.sequences.report_lines import (
    format_frame_counts,
    format_wide_report,
    order_report,
)
from strandwatch.sources.storage import materialize, exists
from strandwatch.sources.text_files import read_numbered_lines


def require_new_folders(spark: SparkSession, *folders: str) -> None:
    """Fail fast with ``FileExistsError`` if any output folder already exists."""
    for folder in folders:
        if exists(spark, folder):
            raise FileExistsError(f"output folder {folder} already exists")


def frame_folder(prefix: str, frame: int) -> str:
    return f"{prefix}_RF{frame}"


def write_wide_report(counts_df: DataFrame, folder: str) -> None:
    """Write wide counts, one row per amino acid, as a single sorted text file in a new folder."""
    require_new_folders(counts_df.sparkSession, folder)
    format_wide_report(order_report(counts_df)).select("report_line").write.text(folder)


def write_frame_reports(counts_df: DataFrame, prefix: str) -> None:
    """Write per-frame counts to three new folders, ``<prefix>_RF1`` through ``<prefix>_RF3``.

    The counts are materialized once for all three writes. A frame with no counts gets an empty report.
    """
    require_new_folders(
        counts_df.sparkSession, *(frame_folder(prefix, frame) for frame in FRAMES)
    )
    lines_df = materialize(format_frame_counts(counts_df))
    for frame in FRAMES:
        lines_df.filter(col("frame") == frame).select("report_line").write.text(
            frame_folder(prefix, frame)
        )


def read_wide_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a wide report into ``amino_acid, rf1, rf2, rf3, report_line, line_position``."""
    fields = split("line", "\t")
    return (
        read_numbered_lines(spark, folder)
        .filter(col("line") != "")
        .select(
            rtrim(fields[0]).alias("amino_acid"),
            *(
                fields[frame].cast("long").alias(name)
                for frame, name in zip(FRAMES, FRAME_COLUMNS)
            ),
            col("line").alias("report_line"),
            col("line_no").cast("int").alias("line_position"),
        )
    )


def read_frame_reports(spark: SparkSession, prefix: str) -> DataFrame:
    """Parse the per-frame reports into ``frame, amino_acid, n, folder_suffix, report_line``."""
    lines_df = spark.read.text([frame_folder(prefix, frame) for frame in FRAMES])
    suffix = regexp_extract("_metadata.file_path", r"(_RF\d)/[^/]*\z", 1)
    line_pattern = r"(?s)\A\((.*),(\d+)\)\z"
    return lines_df.select(
        right(suffix, lit(1)).cast("int").alias("frame"),
        regexp_extract("value", line_pattern, 1).alias("amino_acid"),
        regexp_extract("value", line_pattern, 2).cast("long").alias("n"),
        suffix.alias("folder_suffix"),
        col("value").alias("report_line"),
    )


def write_protein_fasta(proteins_df: DataFrame, folder: str) -> None:
    """Write the rows of `translate_records` as FASTA, under headers such as ``>file7_line1 frame=2``.

    The lines are sorted by range, so a long protein is written by several tasks. The part files, taken
    in the order of their names, form one FASTA text.
    """
    require_new_folders(proteins_df.sparkSession, folder)
    header = format_string(
        ">file%d_line%d frame=%d", "file_id", "header_line_no", "frame"
    )
    text = concat_ws("\n", when(col("chunk_no") == 1, header), "residues")
    proteins_df.orderBy("file_id", "header_line_no", "frame", "chunk_no").select(
        text
    ).write.text(folder)
