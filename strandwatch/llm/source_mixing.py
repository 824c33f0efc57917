"""Mixing sources to target weights by sampling fixed-length word blocks into output shards."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from strandwatch.llm.steps import (
    ceil_div,
    force_repartition,
    document_key,
    settings,
    get_shuffle_partitions,
    materialize,
    with_offsets,
)
from strandwatch.llm.text_batches import (
    SMALL_ARROW_BATCH_CONF,
    segment_positions,
    map_texts,
    mix64,
    split_words,
)

SHARDS_PER_STRIPE = 16
FEISTEL_ROUNDS = 6
DRAW_SCHEMA = "shard bigint, slot bigint, source_key bigint, epoch bigint, block bigint, n_words bigint"
WORD_WITH_SPACE = r"(\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+)"


class Mix(NamedTuple):
    """A sampled source mix. The tables join on ``source_key``, plus ``offset`` to identify a document.

    - ``sources``: ``source, source_size, weight, target``.
    - ``layout``: one row per input row, with ``document``, ``size`` and its word ``offset`` within the source.
    - ``pieces``: spans of ``length`` words starting at word ``start`` of a document, placed at ``block_offset``
      of the block in ``slot`` of ``shard`` during the source's ``epoch``.
    """

    sources: DataFrame
    layout: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin to sources sorted by code point, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .repartitionByRange(asc_nulls_last("source"))
    )
    sources = sources.selectExpr(
        "source", "isnull(source) AS unnamed", "spark_partition_id() AS part", "1 AS n"
    )
    ranked = with_offsets(materialize(sources), "n", [], "part", ["unnamed", "source"])
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        get(weights, (col("offset") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` word counts by weighted water-filling, redistributing the excess of sources at their epoch cap."""
    limit = max_epochs * col("source_size")
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight > limit
        n_capped, remaining_words, remaining_weight = sources.agg(
            count_if(is_capped),
            share * F.sum("source_size") - F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, limit.cast("double"))
            )
        words_per_weight = remaining_words / remaining_weight
        prev_n_capped = n_capped


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)`` without materializing it.

    Uses a Feistel network with the bit width rounded up to an even number, cycle-walking until the value is in range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        half_width = half_widths[pending]
        mask = (1 << half_widths[pending]) - 1
        left = values[pending] >> half_width
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + round_index) ^ right) & mask
            )
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _multinomial_counts(
    quotas: np.ndarray, n_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a shard's block count per source in proportion to the remaining quotas, resampling any excess."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _fill_stripe(
    allocations: pa.Table, n_shards: int, block_words: int, seed: int
) -> pa.Table:
    """Return the `DRAW_SCHEMA` rows for a stripe, a group of shards that share one allocation from each source."""
    allocations, stripe = (
        allocations.sort_by("source_key"),
        allocations["stripe"][0].as_py(),
    )
    rng = np.random.default_rng([seed, stripe])
    ends = allocations["end_draw"].to_numpy()
    remaining = allocations["n_draws"].to_numpy()
    shards = []
    for shard in range(n_shards):
        counts = _multinomial_counts(
            remaining, -(-remaining.sum() // (n_shards - shard)), rng
        )
        sources = np.repeat(np.arange(len(remaining)), counts)
        draws = (ends - remaining)[sources] + segment_positions(counts)
        shards.append(
            [
                np.full_like(draws, stripe * n_shards + shard),
                rng.permutation(len(draws)),
                sources,
                draws,
            ]
        )
        remaining = remaining - counts
    shard, slot, sources, draws = np.hstack(shards)

    key, size, quota = (
        allocations[name].to_numpy()[sources]
        for name in ("source_key", "source_size", "quota")
    )
    epoch, position = np.divmod(draws, -(-size // block_words))
    n_words = np.minimum(
        np.minimum(size, quota - epoch * size) - position * block_words, block_words
    )
    # Keep a source's final partial block last, so the word count before any position is known.
    block = position.copy()
    is_full = position < size // block_words
    permutation_keys = mix64(mix64(key.view(np.uint64) + seed) + epoch.view(np.uint64))
    block[is_full] = permute(
        position[is_full], size[is_full] // block_words, permutation_keys[is_full]
    )
    return pa.table(
        dict(
            shard=shard,
            slot=slot,
            source_key=key,
            epoch=epoch,
            block=block,
            n_words=n_words,
        )
    )


def _sample_blocks(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Distribute each source's blocks evenly across stripes of shards, and fill each stripe independently."""
    sources = sources.withColumn("quota", F.round("target").cast("long")).filter(
        col("quota") > 0
    )
    full_epoch_blocks = expr("quota div source_size") * ceil_div(
        col("source_size"), block_words
    )
    sources = sources.withColumn(
        "total", full_epoch_blocks + ceil_div(expr("quota % source_size"), block_words)
    )
    n_shards = -(-(sources.agg(F.sum("total")).first()[0] or 1) // shard_blocks)
    n_stripes = -(-n_shards // SHARDS_PER_STRIPE)
    allocations = (
        sources.withColumn("n_portions", least("total", lit(n_stripes)))
        .withColumn("portion", explode(sequence(lit(1), "n_portions")))
        .withColumn("stripe", pmod(col("portion") + F.hash("source_key"), n_stripes))
        .withColumn("end_draw", expr("portion * total div n_portions"))
        .withColumn("n_draws", expr("end_draw - (portion - 1) * total div n_portions"))
        .select("stripe", "source_key", "source_size", "quota", "end_draw", "n_draws")
    )
    stripes = force_repartition(allocations, "stripe").groupBy("stripe")
    shards_per_stripe = -(-n_shards // n_stripes)
    return stripes.applyInArrow(
        lambda stripe: _fill_stripe(stripe, shards_per_stripe, block_words, seed),
        DRAW_SCHEMA,
    )


def _assign_document_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Assign each document a cumulative word offset within its source, ordered by a seeded hash."""
    word_count = map_texts(
        lambda texts: pa.array(np.diff(split_words(texts).bounds)), "bigint"
    )
    with settings(documents.sparkSession, SMALL_ARROW_BATCH_CONF):
        doc_sizes = materialize(
            documents.select(document_key(), "source", word_count.alias("size"))
        )
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "document"), 1)
    bucket = shiftright(sort_key, 63 - get_shuffle_partitions(documents).bit_length())
    doc_sizes = doc_sizes.withColumns(
        {"source_key": xxhash64("source"), "order": sort_key, "part": bucket}
    )
    return with_offsets(
        doc_sizes, "size", ["source_key"], "part", ["order", "document"]
    ).drop("order", "part")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` times the corpus word count according to the ``source, weight`` rows of ``weights``.

    Each source is capped at ``max_epochs`` times its size, and the shortfall is redistributed to the others
    by weight. Each source's words are split into blocks. A shard of about ``shard_blocks`` slots samples its
    per-source block counts from a multinomial distribution, and a source's n-th slot gets the n-th block of
    a per-epoch permutation. Shards sample from the remaining quotas and a source's last block is truncated,
    so each source meets its target word count exactly. The result depends only on the rows and the seed.

    A null source is treated like any other, a source without a weight is not sampled, and a null text has no
    words. Duplicate rows and rows with a null ID count as separate documents. Other columns are ignored.
    """
    layout = materialize(_assign_document_offsets(documents, seed))
    weights = weights.groupBy(xxhash64("source").alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = layout.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = source_sizes.join(weights, "source_key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = _with_targets(materialize(weighted), share, max_epochs)

    block_ids = expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    doc_blocks = layout.filter(col("size") > 0).withColumn("block", explode(block_ids))
    block_start = col("block") * block_words
    start = greatest("offset", block_start)
    end = least(col("offset") + col("size"), block_start + col("n_words"))
    # Force a sort-merge join: the draws grow with the corpus, but Spark would estimate their size
    # from the small sources table and broadcast them.
    draws = _sample_blocks(sources, block_words, shard_blocks, seed).hint("merge")
    pieces = doc_blocks.join(draws, ["source_key", "block"]).select(
        *("shard", "slot", "source_key", "epoch", "document", "offset", "size"),
        (start - block_start).alias("block_offset"),
        (start - col("offset")).alias("start"),
        (end - start).alias("length"),
    )
    return Mix(sources, layout, pieces.filter(col("length") > 0))


def count_sampled_words(mix: Mix) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source`` per input row; ``taken`` sums over all epochs."""
    join_keys = ["source_key", "offset", "size"]
    sampled_counts = mix.pieces.groupBy(*join_keys).agg(F.sum("length").alias("taken"))
    return (
        mix.layout.join(sampled_counts, join_keys, "left")
        .join(mix.sources.drop("source"), "source_key", "left")
        .select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )
    )


def build_mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampled rows of ``documents``, one per epoch and contiguous span of words.

    A span that covers a whole document keeps its text unchanged. A partial span has only its own words and their
    trailing whitespace.
    """
    group_keys = ["source_key", "document", "offset", "size", "epoch"]
    cumulative_length = F.sum("length").over(
        Window.partitionBy(*group_keys).orderBy("start")
    )
    spans = (
        mix.pieces.withColumn(
            "skipped", col("start") + col("length") - cumulative_length
        )
        .groupBy(*group_keys, "skipped")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.sum("length").cast("int").alias("length"),
        )
    )
    join_keys = ["document", "source_key"]
    keyed_docs = documents.select(
        document_key(), xxhash64("source").alias("source_key"), struct("*").alias("row")
    )
    words = F.slice(
        regexp_extract_all("row.text", lit(WORD_WITH_SPACE)),
        col("start") + 1,
        col("length"),
    )
    text = when(col("length") == col("size"), col("row.text")).otherwise(
        array_join(words, "")
    )
    sampled = keyed_docs.dropDuplicates(join_keys).join(spans, join_keys)
    return sampled.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
