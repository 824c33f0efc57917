"""Schemas and readers for a data folder's Parquet tables. Each is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from strandwatch.sources.storage import is_file

CAPTURE_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, msg_time timestamp_ntz, "
    "msg_key string, msg_value string"
)

SCHEMAS = {
    "fasta_lines": "file_id bigint, line_no bigint, line string",
    "fasta_files": (
        "file_id bigint, file_name string, organism string, code_file string, arrived_at timestamp_ntz"
    ),
    "fasta_revisions": "file_id bigint, revision int, line_no bigint, line string, received_at timestamp_ntz",
    "record_labels": "file_id bigint, header_line_no bigint, is_coding boolean, held_out boolean",
    "codon_table_lines": "code_file string, line_no bigint, line string",
    "peptide_probes": "probe_id bigint, peptide string",
    "syslog_records": CAPTURE_SCHEMA,
    "alert_records": CAPTURE_SCHEMA,
    "log_file_lines": "file_path string, line_no bigint, line string, landed_at timestamp_ntz",
    "offset_commits": (
        "consumer_group string, topic string, partition_no bigint, next_offset bigint, "
        "committed_at timestamp_ntz"
    ),
    "alert_configs": (
        "config_id bigint, consumer_group string, in_pattern string, out_topic string, "
        "interval_ms bigint, threshold int"
    ),
}
# Optional table derived from ``fasta_lines``. Its schema is inferred from the stored files.
TILE_TABLE = "fasta_tiles"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream_options(spark: SparkSession) -> dict[str, str | int]:
    """Return file stream options that rate-limit backlog processing and effectively disable the file age cutoff."""
    return {
        # Two input splits per core, at the default split size of 128 MiB.
        "maxBytesPerTrigger": spark.sparkContext.defaultParallelism * 2 * 128 * 2**20,
        # By default, Spark ignores files modified more than a week before the newest file it has seen.
        "maxFileAge": "36500d",
    }


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a folder, as a stream."""
    if is_file(spark, path):
        # The file stream source requires a folder or glob, so use a glob that matches only this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(spark))
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
