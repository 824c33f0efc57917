"""Amino-acid counting jobs that read FASTA text and a codon table file and write text reports.

By default they reproduce the legacy results (``compat``): header lines are counted like any other
line, and every tab in the codon table is a field delimiter. ``compat=False`` selects the corrected
behavior, which skips headers and treats consecutive tabs as one delimiter.
"""

from pyspark.sql import DataFrame, SparkSession

from strandwatch.operators.scaling import repartition_if_needed
from strandwatch.operators.sequences.codon_tables import resolve_codon_table
from strandwatch.operators.sequences.frames import frame_counts, wide_counts
from strandwatch.sources.reports import write_frame_reports, write_wide_report
from strandwatch.sources.text_files import read_codon_table, read_sequence_lines


def _read_inputs(
    spark: SparkSession, input_path: str, code_file: str, compat: bool
) -> tuple[DataFrame, DataFrame]:
    codon_table = resolve_codon_table(read_codon_table(spark, code_file, compat=compat))
    return (
        repartition_if_needed(read_sequence_lines(spark, input_path, compat=compat)),
        codon_table,
    )


def amino_acid_report_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    code_file: str,
    *,
    compat: bool = True
) -> None:
    """Write one sorted report with a line per amino acid and a count per frame.

    With ``compat``, the one- or two-character prefix that a frame skips is also looked up.
    """
    lines, codon_table = _read_inputs(spark, input_path, code_file, compat)
    write_wide_report(wide_counts(lines, codon_table, prefixes=compat), output_folder)


def amino_acid_frames_job(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    code_file: str,
    *,
    compat: bool = True
) -> None:
    """Write the counts of each frame to its own folder, ``<output_prefix>_RF1`` to ``_RF3``."""
    lines, codon_table = _read_inputs(spark, input_path, code_file, compat)
    write_frame_reports(frame_counts(lines, codon_table), output_prefix)
