"""Jobs that ingest FASTA lines and codon tables and write them as tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    substring_index,
    unix_micros,
    zeroifnull,
)

from strandwatch.functions.clock import from_micros
from strandwatch.functions.dna import FRAME_COLUMNS
from strandwatch.operators.scaling import join_skewed
from strandwatch.operators.sequences.codon_tables import (
    GeneticCode,
    find_malformed_code_lines,
    codon_dictionaries,
    standard_code_lines,
)
from strandwatch.operators.sequences.file_counts import (
    count_by_file,
    count_with_registered_codes,
    files_without_code,
)
from strandwatch.operators.sequences.tiles import tile_table
from strandwatch.sources.keyed_table import KeyedTable
from strandwatch.sources.storage import materialize, write_table
from strandwatch.sources.tables import TILE_TABLE, read_table, table_path
from strandwatch.sources.text_files import read_fasta_files, read_numbered_lines


def import_fasta_files(
    spark: SparkSession, path: str, data_dir: str, codon_tables_path: str | None = None
) -> None:
    """Create the ``fasta_lines``, ``fasta_files`` and ``codon_table_lines`` tables in a new data directory.

    ``organism`` is null for all files. Codon tables are identified by file name; if none are provided,
    ``standard.txt`` is generated from the standard genetic code.
    """
    fasta_lines = read_fasta_files(spark, path)
    null_string = lit(None).cast("string")
    files = fasta_lines.select(
        "file_id", col("file_path").alias("file_name")
    ).distinct()
    arrived_at = from_micros(unix_micros(current_timestamp()))
    if codon_tables_path is None:
        code_lines = standard_code_lines(spark)
    else:
        file_name = substring_index("file_path", "/", -1).alias("code_file")
        code_lines = read_numbered_lines(spark, codon_tables_path).select(
            file_name, "line_no", "line"
        )
    tables = {
        "fasta_lines": fasta_lines.select("file_id", "line_no", "line"),
        "fasta_files": files.withColumns(
            {
                "organism": null_string,
                "code_file": null_string,
                "arrived_at": arrived_at,
            }
        ),
        "codon_table_lines": code_lines,
    }
    for table_name, df in tables.items():
        write_table(df, table_path(data_dir, table_name))


def store_tiles(spark: SparkSession, data_dir: str) -> None:
    """Write the tile table used by whole-record queries. The directory's ``fasta_lines`` must be final."""
    tile_table(read_table(spark, data_dir, "fasta_lines")).write.parquet(
        table_path(data_dir, TILE_TABLE)
    )


def load_codon_dictionaries(code_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid codon tables to ``dictionaries`` and the validation errors of the rest to ``bad_lines``."""
    write_table(find_malformed_code_lines(code_lines), f"{output_dir}/bad_lines")
    return write_table(codon_dictionaries(code_lines), f"{output_dir}/dictionaries")


def count_registered_files(
    lines: DataFrame, files: DataFrame, code_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Write per-file counts to ``counts`` and list files without a valid codon table in ``set_aside``."""
    write_table(files_without_code(lines, files, code_lines), f"{output_dir}/set_aside")
    return write_table(
        count_with_registered_codes(lines, files, code_lines), f"{output_dir}/counts"
    )


@dataclass(frozen=True)
class FileCountStore:
    """Per-file amino-acid counts, updated incrementally as files are revised, added and deleted.

    Each revised file also has a marker row with a null amino acid. It records the current revision even
    when the file has no counts, acting as a tombstone so that a stale update can't restore a deleted file.
    """

    folder: str
    code: GeneticCode

    @property
    def table(self) -> KeyedTable:
        schema = "file_id bigint, amino_acid string, revision int, rf1 bigint, rf2 bigint, rf3 bigint"
        return KeyedTable(self.folder, schema, key=["file_id"])

    def load(self, lines: DataFrame) -> None:
        """Run the initial load of the counts. Does nothing if the store is already initialized."""
        if self.table.next_version(lines.sparkSession) == 0:
            counts = count_by_file(lines, self.code).withColumn(
                "revision", lit(None).cast("int")
            )
            self.table.replace(counts, version=0)

    def revise(self, updates: DataFrame) -> None:
        """Recompute and upsert counts only for files whose incoming revision is newer than the stored one."""
        spark = updates.sparkSession
        markers = self.table.read(spark).filter(col("amino_acid").isNull())
        new_revisions = materialize(
            updates.groupBy("file_id")
            .agg(F.max("revision").alias("revision"))
            .join(
                markers.select("file_id", col("revision").alias("in_force")),
                "file_id",
                "left",
            )
            .filter(col("in_force").isNull() | (col("revision") > col("in_force")))
            .drop("in_force")
        )
        lines = join_skewed(updates, new_revisions, new_revisions.columns).select(
            *new_revisions.columns, "line_no", "line"
        )
        counts = count_by_file(lines.distinct(), self.code, keys=new_revisions.columns)
        self.table.upsert(
            counts.unionByName(new_revisions, allowMissingColumns=True),
            self.table.next_version(spark),
        )

    def counts(self, spark: SparkSession) -> DataFrame:
        """Return ``file_id, amino_acid, revision, rf1, rf2, rf3``. Files that were never revised have revision 0."""
        stored_counts = self.table.read(spark).filter(col("amino_acid").isNotNull())
        return stored_counts.select(
            "file_id",
            "amino_acid",
            zeroifnull("revision").alias("revision"),
            *FRAME_COLUMNS,
        )
