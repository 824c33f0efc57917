"""Split MinHash buckets into bounded-size comparison tasks without enumerating each bucket's pairs.

A bucket's leader is the member with the most duplicates, which is most likely the original. Buckets with the
same leader form its *neighbourhood*, so any two nodes that share a bucket also share a neighbourhood. An initial
linear pass links members to anchors, which resolves large near-duplicate clusters. Tiles cover the remaining pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from strandwatch.llm.steps import Materializer, ceil_div
from strandwatch.operators.scaling import join_skewed

TILE_KEY = ("leader", "open_block", "block")
TIE_BREAK_BITS = 40


def leader_rank(node: Column, n_copies: Column) -> Column:
    """Return a rank that increases with the node's number of copies, breaking ties by hash."""
    tie_break = shiftrightunsigned(xxhash64(node), 64 - TIE_BREAK_BITS)
    return (
        shiftleft(least(n_copies, lit(2 ** (62 - TIE_BREAK_BITS))), TIE_BREAK_BITS)
        + tie_break
    ).alias("rank")


def build_neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Aggregate ``node, rank, bucket`` into ``node, rank, leaders``, dropping nodes found only in singleton buckets."""
    bucket_leaders = (
        buckets.groupBy("bucket")
        .agg(max_by("node", "rank").alias("leader"), count("*").alias("n_members"))
        .filter(col("n_members") > 1)
        .select("bucket", "leader")
    )
    members = join_skewed(buckets, bucket_leaders.hint("shuffle_hash"), ["bucket"])
    return members.groupBy("node").agg(
        F.max("rank").alias("rank"), collect_set("leader").alias("leaders")
    )


def with_anchors(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's top-ranked ``anchor`` from ``node, anchor, rank`` edges. Nodes sharing one are connected."""
    anchors = edges.groupBy("node").agg(
        F.max(struct("rank", "anchor"))["anchor"].alias("anchor")
    )
    return nodes.join(anchors, "node", "left").withColumn(
        "anchor", coalesce("anchor", "node")
    )


def block_id(n_blocks_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), col(n_blocks_col))


def all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def build_candidate_tiles(
    members: DataFrame, block_weight: int, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the tiles, keyed by `TILE_KEY`, that cover all member pairs with different anchors.

    ``members`` has ``leader, node, anchor, weight``; extra columns are passed through. A member ``is_open``
    unless it has its neighbourhood's main anchor. Each tile pairs a block of open members with a block of all
    members, each with a total weight of about ``block_weight``. Two members with the main anchor are never paired.
    """
    anchor_weights = members.groupBy("leader", "anchor").agg(
        F.sum("weight").alias("weight")
    )
    block_layout = anchor_weights.groupBy("leader").agg(
        F.max(struct("weight", "anchor"))["anchor"].alias("main_anchor"),
        ceil_div(F.sum("weight"), block_weight).alias("n_blocks"),
        ceil_div(F.sum("weight") - F.max("weight"), block_weight).alias(
            "n_open_blocks"
        ),
    )
    members = join_skewed(
        members, checkpoint(block_layout.filter(col("n_open_blocks") > 0)), ["leader"]
    )
    members = members.withColumn("is_open", col("anchor") != col("main_anchor"))
    open_side = members.filter("is_open").withColumn(
        "open_block", block_id("n_open_blocks")
    )
    other_side = members.withColumn("block", block_id("n_blocks"))
    return (
        open_side.withColumn("block", explode(all_block_ids("n_blocks"))),
        other_side.withColumn("open_block", explode(all_block_ids("n_open_blocks"))),
    )
