"""Standalone queries for each step of the two amino-acid reports, using the corrected (non-compat) behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull

from strandwatch.operators.scaling import repartition_if_needed
from strandwatch.operators.sequences import codon_tables, frames, report_lines
from strandwatch.plans import inputs
from strandwatch.sources import reports
from strandwatch.sources.storage import new_work_path


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.count_tokens(inputs.sequence_text(spark, data_dir))


def _sum_counts(tokens_df: DataFrame, *keys: str) -> DataFrame:
    return tokens_df.groupBy(*keys).agg(F.sum("n").alias("n"))


def split_reading_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sequence line in all three reading frames."""
    return frames.split_reading_frames(
        frames.drop_headers(repartition_if_needed(inputs.fasta_lines(spark, data_dir)))
    )


def resolve_codon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective mapping for each codon in each table, with the number of matching tokens."""
    resolved_df = codon_tables.resolve_codon_table(
        codon_tables.parse_codons(inputs.code_lines(spark, data_dir))
    )
    usage_df = resolved_df.join(
        _sum_counts(_tokens(spark, data_dir), "codon"), "codon", "left"
    )
    return usage_df.select(*resolved_df.columns, zeroifnull("n").alias("n_tokens"))


def translate_codons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate codons using the standard table and count each codon per frame."""
    translated_df = frames.translate_codons(
        _tokens(spark, data_dir), inputs.dictionary(spark, data_dir)
    )
    return _sum_counts(translated_df, "frame", "codon", "amino_acid")


def match_codons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token per frame and flag whether it matches a codon in the standard table."""
    matched_df = frames.match_codons(
        _tokens(spark, data_dir), inputs.dictionary(spark, data_dir)
    )
    return _sum_counts(matched_df, "frame", "codon", "amino_acid", "matched")


def count_frames_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amino acids in wide format, with one column for each of the three reading frames."""
    return frames.wide_counts(
        inputs.sequence_text(spark, data_dir), inputs.dictionary(spark, data_dir)
    )


def count_per_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count by frame and amino acid in long format, including each frame's group of unmatched tokens."""
    matched_df = frames.match_codons(
        _tokens(spark, data_dir), inputs.dictionary(spark, data_dir)
    )
    return frames.count_per_frame(matched_df)


def drop_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-frame counts, excluding the groups of unmatched tokens."""
    return frames.drop_zero_counts(count_per_frame(spark, data_dir))


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the wide counts in report order and add each row's 1-based position."""
    sorted_df = report_lines.order_report(count_frames_wide(spark, data_dir))
    return sorted_df.withColumn(
        "line_position", (monotonically_increasing_id() + 1).cast("int")
    )


def format_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide counts with a formatted report line for each row."""
    return report_lines.format_wide_report(count_frames_wide(spark, data_dir))


def format_frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-frame counts with a formatted report line for each row."""
    return report_lines.format_frame_counts(drop_zero_counts(spark, data_dir))


def write_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide report to shared storage and read it back."""
    folder = new_work_path(spark, "wide-report")
    reports.write_wide_report(count_frames_wide(spark, data_dir), folder)
    return reports.read_wide_report(spark, folder)


def write_frame_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three per-frame reports to shared storage and read them back."""
    prefix = f"{new_work_path(spark, 'frame-reports')}/counts"
    reports.write_frame_reports(drop_zero_counts(spark, data_dir), prefix)
    return reports.read_frame_reports(spark, prefix)
