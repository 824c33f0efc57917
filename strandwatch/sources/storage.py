"""Shared storage utilities: working folders, lineage truncation and atomic folder commits.

All operations use the Hadoop FileSystem API, so paths can point to any file system that Spark supports.
Like Spark's streaming checkpoints, `commit_folder` requires atomic directory renames.
"""

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def claim_sequence_number(spark: SparkSession, folder: str) -> int:
    """Allocate the next number in a sequence shared by multiple writers by creating a marker file for it.

    The sequence has no gaps, so exponential and binary search can find its end without listing the folder.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)

    def is_free(seq_no: int) -> bool:
        return not fs.exists(hadoop_path.suffix(f"/{seq_no}"))

    seq_no = bisect_left(
        range(next(2**power for power in count() if is_free(2**power))),
        True,
        key=is_free,
    )
    while not fs.createNewFile(hadoop_path.suffix(f"/{seq_no}")):
        seq_no += 1
    return seq_no


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, from ``spark.checkpoint.dir`` or the SparkContext.

    If no checkpoint directory is configured, fall back to a temporary folder in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strandwatch-"))
    return sc.getCheckpointDir()


def get_persistent_folder(spark: SparkSession) -> str | None:
    """Return the configured shared folder that persists across runs, or None. Never use the temporary fallback."""
    return (spark.conf.get(CHECKPOINT_SETTING, None) or "").rstrip("/") or None


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique working path on shared storage."""
    return f"{get_shared_folder(spark)}/strandwatch/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it when the context exits."""
    folder = new_work_path(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet to a new folder, and return the stored table."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage, truncating lineage so the result survives executor loss.

    The stored table also has size statistics, so Spark broadcasts it in joins only if it is small.
    """
    return write_table(rows, new_work_path(rows.sparkSession, "step"))


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        step_ids = count()
        yield lambda rows: write_table(rows, f"{folder}/{next(step_ids)}")


def commit_folder(
    rows: DataFrame, parent: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Atomically write rows as Parquet to ``parent/name``.

    An existing folder is left unchanged, which makes micro-batch replays idempotent. The rows are still
    evaluated in that case, because stateful streaming operators only advance when their output is consumed.
    """
    spark = rows.sparkSession
    fs, target_path = _resolve_hadoop_path(spark, f"{parent}/{name}")
    if fs.exists(target_path):
        rows.write.format("noop").mode("append").save()
        return
    # Spark's readers skip names that start with an underscore.
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(staging)
    if not fs.rename(_resolve_hadoop_path(spark, staging)[1], target_path):
        raise OSError(f"could not move {staging} to {parent}/{name}")


def commit_partitions(
    rows: DataFrame,
    parent: str,
    partition_col: str,
    resolve_target: Callable[[int], str | None],
) -> list[int]:
    """Write rows partitioned by an integer column in one job, then commit each partition to its target folder.

    Commits are atomic per partition. Partitions without a target are skipped. Returns all partition values,
    including the skipped ones.
    """
    spark = rows.sparkSession
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    rows.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
        staging
    )
    values = [
        int(name.removeprefix(f"{partition_col}="))
        for name in list_names(spark, staging)
        if "=" in name
    ]
    fs, staging_path = _resolve_hadoop_path(spark, staging)
    for value in values:
        if folder := resolve_target(value):
            target_path = _resolve_hadoop_path(spark, folder)[1]
            fs.mkdirs(target_path.getParent())
            if not fs.rename(
                staging_path.suffix(f"/{partition_col}={value}"), target_path
            ):
                raise OSError(f"could not move a part of {staging} to {folder}")
    fs.delete(staging_path, True)
    return values
