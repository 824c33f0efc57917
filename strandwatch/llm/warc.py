"""Serialize WARC records (ISO 28500) and read them into rows with their byte offsets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    translate,
    when,
)

from strandwatch.llm.steps import materialize, with_offsets

VERSION_LINE = "WARC/{}\r\n"


def build_resource_record(
    record_id: Column, uri: Column, date: Column, html: Column, version: str = "1.1"
) -> Column:
    """Serialize a web page as a binary WARC resource record. Null fields are written as empty values."""
    block = coalesce(html, lit(""))
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": concat(lit("<"), record_id, lit(">")),
        "WARC-Date": date,
        "WARC-Target-URI": translate(uri, "\r\n", ""),
        "Content-Type": lit("text/html"),
        "Content-Length": octet_length(block).cast("string"),
    }
    header = [
        part
        for name, value in fields.items()
        for part in (lit(f"{name}: "), value, lit("\r\n"))
    ]
    parts = (
        lit(VERSION_LINE.format(version)),
        *header,
        lit("\r\n"),
        block,
        lit("\r\n\r\n"),
    )
    return concat_ws("", *parts).cast("binary")


def read_records(spark: SparkSession, path: str, version: str = "1.1") -> DataFrame:
    """Read the WARC files at ``path`` as ``archive, offset, record``, where ``archive`` is the file name.

    Records are delimited by version lines. This avoids relying on length fields, which may be corrupt, and
    lets multiple tasks read one file. A record with a corrupt version line is merged into the previous record,
    and any content before the first version line is also returned as a record. Only a leading byte order mark
    and a bare trailing version line are dropped. Offsets in compressed files refer to uncompressed bytes.
    """
    delimiter = VERSION_LINE.format(version)
    chunks = spark.read.text(path, lineSep=delimiter).select(
        col("_metadata.file_name").alias("archive"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").cast("binary").alias("content"),
    )
    chunks = materialize(
        chunks.withColumn("length", length("content") + len(delimiter))
    )
    # Restore the version line that Spark strips before every chunk except the first in a file.
    prefix = when(col("offset") > 0, lit(delimiter.encode())).otherwise(lit(b""))
    records = with_offsets(chunks, "length", ["archive"], "split", ["position"]).select(
        "archive",
        (col("offset") - length(prefix)).alias("offset"),
        concat(prefix, "content").alias("record"),
    )
    return records.filter(length("record") > 0)
