"""Fixity audit for replicated archives, using Merkle trees to detect and locate differences between replicas."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from strandwatch.llm.steps import materialize

# Domain separation: leaves and inner nodes use different hash prefixes, so one can't be mistaken for the other.
LEAF, INNER = "leaf", "inner"
REPLICA_KEY = ("archive", "replica")


class MerkleTrees(NamedTuple):
    """One Merkle tree per archive and replica, stored as materialized tables.

    ``records`` has ``archive, replica, offset, length, sha256`` and the leaf's ``node``. ``levels`` has
    ``archive, replica, node, hash``, ordered from leaves to roots. The parent of node n is n // fan_out.
    """

    records: DataFrame
    levels: list[DataFrame]
    fan_out: int


def _hash_in_order(prefix: str, *fields: str) -> Column:
    sorted_children = sort_array(collect_set(struct(*fields)))
    lines = transform(
        sorted_children, lambda child: concat_ws(":", *(child[name] for name in fields))
    )
    return sha2(concat_ws("\n", lit(prefix), lines), 256).alias("hash")


def build_merkle_trees(
    records: DataFrame, range_bytes: int = 2**16, fan_out: int = 16
) -> MerkleTrees:
    """Build Merkle trees from ``replica, archive, offset, record`` rows. Only digests are shuffled.

    Each leaf covers the records starting in a fixed offset range, so trees align across replicas even when
    records are missing. Each group is bounded by one range or ``fan_out`` nodes, regardless of archive size.
    Duplicate rows count once, and null records are treated as empty. Other columns are ignored.
    """
    content = coalesce(col("record").cast("binary"), lit(b""))
    offset = col("offset").cast("long")
    digests = records.select(
        *REPLICA_KEY,
        offset,
        length(content).cast("long").alias("length"),
        sha2(content, 256).alias("sha256"),
        when(
            col("archive").isNotNull() & (offset >= 0),
            expr(f"offset div {range_bytes}"),
        ).alias("node"),
    )
    digests = materialize(digests)
    leaves = digests.dropna(subset="node").groupBy(*REPLICA_KEY, "node")
    levels = [
        materialize(leaves.agg(_hash_in_order(LEAF, "offset", "length", "sha256")))
    ]
    max_node = levels[0].agg(F.max("node")).first()[0]
    while max_node:
        children = levels[-1].withColumnRenamed("node", "child")
        parents = children.groupBy(
            *REPLICA_KEY, expr(f"child div {fan_out}").alias("node")
        )
        levels.append(materialize(parents.agg(_hash_in_order(INNER, "child", "hash"))))
        max_node //= fan_out
    return MerkleTrees(digests, levels, fan_out)


def find_mismatched_leaves(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return ``archive, node`` for leaves that differ across replicas, descending only into mismatched subtrees."""
    is_mismatch = (count("*") < len(replicas)) | (F.min("hash") != F.max("hash"))
    mismatches = None
    for level in reversed(trees.levels):
        nodes = level.filter(col("replica").isin(*replicas))
        if mismatches is not None:
            nodes = nodes.withColumn("parent", expr(f"node div {trees.fan_out}"))
            nodes = nodes.join(
                mismatches.toDF("archive", "parent"), ["archive", "parent"], "left_semi"
            )
        mismatches = (
            nodes.groupBy("archive", "node")
            .agg(is_mismatch.alias("differ"))
            .filter("differ")
            .drop("differ")
        )
    return mismatches


def _classify_replica_faults(
    suspect_records: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Take a majority vote on each record and classify the fault in each replica that disagrees."""
    votes = suspect_records.groupBy("archive", "offset", "length", "sha256").agg(
        collect_set("replica").alias("by")
    )
    has_majority = 2 * size("by") + array_contains("by", replicas[0]).cast("int") > len(
        replicas
    )
    minority_replicas = when(
        has_majority, array_except(lit(list(replicas)), "by")
    ).otherwise(col("by"))
    faults = votes.withColumn("lacks", has_majority).withColumn(
        "replica", explode(minority_replicas)
    )

    def has_missing_and_extra(*keys: str) -> Column:
        window = Window.partitionBy(*REPLICA_KEY, *keys)
        return bool_or("lacks").over(window) & ~bool_and("lacks").over(window)

    faults = faults.withColumn("moved", has_missing_and_extra("sha256")).withColumn(
        "altered", has_missing_and_extra("offset", "moved")
    )
    status_if_present = (
        when(col("moved"), "moved").when(col("altered"), "altered").otherwise("extra")
    )
    status = when(~col("lacks"), status_if_present).when(
        ~col("moved") & ~col("altered"), "missing"
    )
    return faults.select(
        *REPLICA_KEY, status.alias("status"), "offset", "length", "sha256"
    ).dropna(subset="status")


def audit_replicas(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return ``archive, replica, root, status, offset, length, sha256`` per faulty record or ``intact`` replica.

    A record is correct if a majority of ``replicas`` have it at that offset; the first replica breaks ties.
    A faulty record is ``altered`` if different bytes are expected at its offset, ``moved`` if it is expected at
    another offset, and ``extra`` otherwise. An expected record that is absent is ``missing``; a replica with no
    records also has a null root. Rows without an archive or a valid offset are ``unplaced``. Rows with a null
    or unlisted replica are ignored.
    """
    replicas = list(dict.fromkeys(replicas))
    records = trees.records.filter(col("replica").isin(*replicas))
    faults = _classify_replica_faults(
        records.join(
            find_mismatched_leaves(trees, replicas), ["archive", "node"], "left_semi"
        ),
        replicas,
    )
    invalid_records = (
        records.filter(col("node").isNull())
        .withColumn("status", lit("unplaced"))
        .drop("node")
        .distinct()
    )
    roots = (
        trees.levels[-1]
        .filter(col("replica").isin(*replicas))
        .select(*REPLICA_KEY, col("hash").alias("root"))
    )
    return roots.join(
        faults.unionByName(invalid_records), list(REPLICA_KEY), "full"
    ).fillna("intact", "status")
