"""Shared inputs and settings for the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strandwatch.functions.genetic_code import STANDARD_CODE_FILE
from strandwatch.functions.syslog import ERROR
from strandwatch.operators.logs.configs import AlertConfig
from strandwatch.operators.logs.entries import log_entries
from strandwatch.operators.scaling import repartition_if_needed
from strandwatch.operators.sequences.codon_tables import (
    GeneticCode,
    get_codon_dictionary,
    collect_genetic_code,
)
from strandwatch.operators.sequences.frames import drop_headers
from strandwatch.sources.storage import exists
from strandwatch.sources.tables import TILE_TABLE, read_table, stream_table, table_path
from strandwatch.sources.topics import Capture

# Log timestamps have no year. Models are trained on entries before the cutoff and applied to the rest.
LOG_YEAR = 2024
TRAINING_CUTOFF = datetime(2024, 3, 4)
MAIN_ALERT_CONFIG = AlertConfig(
    "alerts-main",
    in_pattern="input",
    out_topic="output",
    interval_ms=5000,
    threshold=ERROR,
)


def fasta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fasta_lines")


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input for tiling: the stored tile table if it was fully written, otherwise the FASTA lines."""
    tiles_path = table_path(data_dir, TILE_TABLE)
    return (
        spark.read.parquet(tiles_path)
        if exists(spark, f"{tiles_path}/_SUCCESS")
        else fasta_lines(spark, data_dir)
    )


def sequence_text(
    spark: SparkSession, data_dir: str, *, headers: bool = False
) -> DataFrame:
    """Read only the FASTA ``line`` column, repartitioned if needed for parallelism, for counts across all files."""
    lines = fasta_lines(spark, data_dir).select("line")
    return repartition_if_needed(lines if headers else drop_headers(lines))


def fasta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fasta_files")


def code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "codon_table_lines")


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codon dictionary for the standard codon table in the data directory."""
    return get_codon_dictionary(code_lines(spark, data_dir), STANDARD_CODE_FILE)


def code(spark: SparkSession, data_dir: str) -> GeneticCode:
    return collect_genetic_code(dictionary(spark, data_dir))


def syslog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "syslog_records")


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_entries(repartition_if_needed(syslog_records(spark, data_dir)), LOG_YEAR)


def entry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_entries(stream_table(spark, data_dir, "syslog_records"), LOG_YEAR)


def input_topics(data_dir: str) -> Capture:
    return Capture(table_path(data_dir, "syslog_records"))


def alert_archive(data_dir: str) -> Capture:
    return Capture(table_path(data_dir, "alert_records"))
