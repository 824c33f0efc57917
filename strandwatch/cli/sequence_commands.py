"""CLI commands that read FASTA text."""

from argparse import Namespace

from pyspark.sql import SparkSession

from strandwatch.cli.options import add_command, add_stream_options, build_stream_run
from strandwatch.jobs.amino_acid_reports import (
    amino_acid_frames_job,
    amino_acid_report_job,
)
from strandwatch.jobs.sequence_tables import import_fasta_files, store_tiles
from strandwatch.operators.sequences.codon_tables import resolve_codon_table
from strandwatch.operators.sequences.report_lines import order_report
from strandwatch.sources.text_files import read_codon_table, watch_text_files
from strandwatch.streaming.sequence_totals import maintain_amino_acid_totals

INPUT_HELP = "FASTA file, folder or glob"
CODE_FILE_HELP = "codon table: name, symbol and codons, separated by tabs"


def report(spark: SparkSession, args: Namespace) -> None:
    """Count amino acids in the three reading frames and write one sorted report."""
    amino_acid_report_job(
        spark, args.input, args.output, args.code_file, compat=not args.corrected
    )


def frames(spark: SparkSession, args: Namespace) -> None:
    """Count amino acids and write one output folder per reading frame."""
    amino_acid_frames_job(
        spark, args.input, args.output, args.code_file, compat=not args.corrected
    )


def totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the corrected amino-acid counts as FASTA files land in a folder."""
    codon_table = resolve_codon_table(read_codon_table(spark, args.code_file))
    lines = watch_text_files(spark, args.folder)
    run = build_stream_run(spark, args, args.folder)
    order_report(maintain_amino_acid_totals(lines, codon_table, run).final(spark)).show(
        100, truncate=False
    )


def import_fasta(spark: SparkSession, args: Namespace) -> None:
    """Import FASTA text into a data folder for the built-in queries."""
    import_fasta_files(spark, args.input, args.data_dir, args.code_files)
    if args.tiles:
        store_tiles(spark, args.data_dir)


def add_to(subparsers) -> None:
    for func, output_help in (
        (report, "new folder for the report"),
        (frames, "prefix of the new folders *_RF1 to *_RF3"),
    ):
        parser = add_command(subparsers, func)
        parser.add_argument("input", help=INPUT_HELP)
        parser.add_argument("output", help=output_help)
        parser.add_argument("code_file", help=CODE_FILE_HELP)
        parser.add_argument(
            "--corrected",
            action="store_true",
            help="skip headers; read runs of tabs as one",
        )

    parser = add_command(subparsers, totals)
    parser.add_argument("folder")
    parser.add_argument("code_file", help=CODE_FILE_HELP)
    add_stream_options(parser)

    parser = add_command(subparsers, import_fasta)
    parser.add_argument("input", help=INPUT_HELP)
    parser.add_argument("data_dir")
    parser.add_argument(
        "--code-files", help="folder of codon tables, among them standard.txt"
    )
    parser.add_argument(
        "--tiles",
        action="store_true",
        help="also store tiles, to speed up queries over records",
    )
