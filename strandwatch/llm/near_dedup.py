"""Find near-duplicate documents with b-bit MinHash (Li and König, 2010), verifying every link on full shingle sets."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    length,
    lit,
    shiftright,
    when,
)

from strandwatch.llm.banding import (
    TILE_KEY,
    block_id,
    all_block_ids,
    leader_rank,
    build_neighbourhoods,
    build_candidate_tiles,
    with_anchors,
)
from strandwatch.llm.steps import (
    Materializer,
    wrap_rows_in_struct,
    ceil_div,
    force_repartition,
    scratch_tables,
    settings,
    materialize,
)
from strandwatch.llm.text_batches import (
    SMALL_ARROW_BATCH_CONF,
    hash_windows,
    hash_words,
    map_texts,
    mix64,
    split_words,
    to_struct_array,
)
from strandwatch.llm.union_find import union_find
from strandwatch.operators.scaling import join_skewed

# A pair exactly at the threshold has about a 1 in 100,000 chance of missing all bands, or of being
# underestimated by this many standard deviations.
BAND_MISS_RATE = 1e-5
DEVIATIONS = 4.5
BLOCK_SHINGLES, LEAST_WEIGHT = 2**19, 4096


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash signature parameters. ``n_minima`` must be a multiple of 64."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_minima: int = 256
    bits: int = 2
    seed: int = 0

    @property
    def rows_per_band(self) -> int:
        """The largest (most selective) LSH band size that still finds pairs at the threshold."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.n_minima // rows)
            for rows in range(1, 17)
        }
        return max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= BAND_MISS_RATE
            ),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        return self.threshold - DEVIATIONS * math.sqrt(
            match_prob * (1 - match_prob) / self.n_minima
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(texts)
        window_hashes, _ = hash_windows(
            hash_words(words, fold_case=True), words.bounds, self.shingle_words
        )
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            shingles = np.sort(
                window_hashes[
                    start : min(end, max(start + 1, end - self.shingle_words + 1))
                ]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of MinHash values per set, mixed so the low bits of different values match only by chance."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        hash_keys = np.random.default_rng(self.seed).integers(
            2**64, size=self.n_minima, dtype=np.uint64
        )
        min_values = np.empty((self.n_minima, len(offsets)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_values, hash_keys.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets, out=row
            )
        minhashes = np.zeros((len(sets), self.n_minima), np.uint64)
        minhashes[sizes > 0] = mix64(min_values.T + hash_keys)
        return minhashes

    def buckets(self, minhashes: np.ndarray) -> np.ndarray:
        rows = self.rows_per_band
        return (
            minhashes[:, : self.n_minima // rows * rows]
            .reshape(len(minhashes), -1, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low ``bits`` of the MinHash values into bytes, with one bit plane per bit position."""
        return np.hstack(
            [
                np.packbits((minhashes >> bit & 1).astype(bool), axis=1)
                for bit in range(self.bits)
            ]
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from packed signatures, correcting for random low-bit collisions."""
        left, right = (
            side.view(np.uint64).reshape(len(side), self.bits, -1)
            for side in (left, right)
        )
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(left[:, None] ^ right[None], axis=2)
        ).sum(axis=2)
        return 1 - n_mismatches / (self.n_minima * (1 - 0.5**self.bits))

    def confirms(self, a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            a.take(a.searchsorted(b), mode="clip") == b
        )
        return 10**6 * intersection_size >= round(10**6 * self.threshold) * (
            len(a) + len(b) - intersection_size
        )


def _compute_sketches(documents: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = scheme.shingle_sets(texts)
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in sets],
            digest=[xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            buckets=list(scheme.buckets(scheme.minima(sets))),
        )

    sketch_col = map_texts(
        sketch_batch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    return documents.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _with_shingle_sets(
    members: DataFrame, documents: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Add ``shingles``, ``signature`` and ``weight``. Only documents that share a bucket need them."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        sets = scheme.shingle_sets(texts)
        signatures = scheme.pack(scheme.minima(sets))
        return to_struct_array(
            shingles=[row.tobytes() for row in sets],
            signature=[row.tobytes() for row in signatures],
        )

    encoded_col = map_texts(encode_batch, "shingles binary, signature binary")
    return (
        join_skewed(
            documents.toDF("node", "text"), members.hint("shuffle_hash"), ["node"]
        )
        .select(*members.columns, encoded_col.alias("set"))
        .select(*members.columns, "set.*")
        .withColumn(
            "weight", greatest(shiftright(length("shingles"), 3), lit(LEAST_WEIGHT))
        )
    )


def _link_tiles(tiles: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``node, anchor, rank`` links that connect the similar rows within each tile.

    Query rows (``asks``) are compared with candidate rows (``answers``) in descending order of estimated
    similarity. Pairs that are already connected are skipped, so a tile returns fewer links than it has rows.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("rank", "descending")])
        anchors, ranks, is_query, is_candidate = (
            tile[name].to_numpy() for name in ("anchor", "rank", "asks", "answers")
        )
        sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(len(sets), -1)
        _, first_rows, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        roots = first_rows[inverse]
        for row in np.flatnonzero(is_query):
            candidates = np.flatnonzero(
                is_candidate
                & (roots != roots[row])
                & (~is_query | (np.arange(len(sets)) < row))
            )
            if not len(candidates):
                continue
            estimates = scheme.estimate(signatures[[row]], signatures[candidates])[0]
            for candidate in candidates[
                np.argsort(-estimates)[
                    : np.count_nonzero(estimates >= scheme.least_estimate)
                ]
            ]:
                if roots[candidate] != roots[row] and scheme.confirms(
                    sets[row], sets[candidate]
                ):
                    roots[roots == max(roots[row], roots[candidate])] = min(
                        roots[row], roots[candidate]
                    )
        merged = first_rows[roots[first_rows] != first_rows]
        return pa.table(
            {
                "node": anchors[merged],
                "anchor": anchors[roots[merged]],
                "rank": ranks[roots[merged]],
            }
        )

    tiles = tiles.filter(length("shingles") > 0)
    tiles = tiles.select(
        *TILE_KEY, "anchor", "rank", "asks", "answers", "shingles", "signature"
    )
    return (
        force_repartition(tiles, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(link_tile, "node bigint, anchor bigint, rank bigint")
    )


def _find_similar_links(
    candidates: DataFrame, scheme: MinHashScheme, materializer: Materializer
) -> DataFrame:
    """Find links within blocks, replicating the leader to each, and then across the blocks of large neighbourhoods."""
    members = candidates.withColumn("leader", explode("leaders"))
    block_counts = members.groupBy("leader").agg(
        ceil_div(F.sum("weight"), BLOCK_SHINGLES).alias("n_blocks")
    )
    large_groups = materializer(block_counts.filter(col("n_blocks") > 1))
    block_ids = when(col("node") == col("leader"), all_block_ids("n_blocks")).otherwise(
        array(block_id("n_blocks"))
    )
    block_members = (
        members.join(large_groups, "leader", "left")
        .fillna(1, "n_blocks")
        .withColumn("block", explode(block_ids))
    )
    tile_cols = {
        "open_block": col("block"),
        "anchor": col("node"),
        "asks": lit(True),
        "answers": lit(True),
    }
    links = materializer(_link_tiles(block_members.withColumns(tile_cols), scheme))
    if large_groups.isEmpty():
        return links

    anchored = materializer(
        with_anchors(members.join(large_groups, "leader", "left_semi"), links)
    )
    query_side, candidate_side = (
        side.withColumns({"asks": lit(is_query), "answers": lit(not is_query)})
        for side, is_query in zip(
            build_candidate_tiles(anchored, BLOCK_SHINGLES, materializer), (True, False)
        )
    )
    return links.union(_link_tiles(query_side.unionByName(candidate_side), scheme))


def find_near_duplicate_groups(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row. A group's smallest id identifies it and is kept.

    Each document is represented by its set of word shingles, with ASCII case folding; a text shorter than one
    shingle forms a single shingle. Documents are linked if their Jaccard similarity reaches the threshold.
    Identical sets are deduplicated first. LSH banding then generates candidates, bit counts on the packed
    signatures prune most of them, and the rest are verified on the full sets. Texts are shuffled once, and no
    task holds more than two blocks of sets.

    Null texts and texts without words are never linked. Rows with the same id belong to the same group. A row
    with a null id is never linked, has no group and is kept. Other columns are ignored.
    """
    documents = documents.select(col("doc_id").cast("long"), "text")
    with scratch_tables(documents.sparkSession) as materializer, settings(
        documents.sparkSession, SMALL_ARROW_BATCH_CONF
    ):
        sketches = materializer(_compute_sketches(documents, scheme))
        valid_sketches = sketches.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        node = F.min("doc_id")
        distinct_sketches = valid_sketches.groupBy("digest").agg(
            node.alias("node"),
            leader_rank(node, count("*")),
            first("buckets").alias("buckets"),
        )
        distinct_sketches = materializer(distinct_sketches)
        members = build_neighbourhoods(
            distinct_sketches.select("node", "rank", explode("buckets").alias("bucket"))
        )
        links = _find_similar_links(
            materializer(_with_shingle_sets(materializer(members), documents, scheme)),
            scheme,
            materializer,
        )
        exact_links = join_skewed(
            valid_sketches, distinct_sketches.select("digest", "node"), ["digest"]
        ).select("doc_id", "node")
        roots = union_find(exact_links.union(links.drop("rank")), materializer).toDF(
            "doc_id", "root"
        )
        groups = sketches.join(roots, "doc_id", "left")
        groups = materialize(
            groups.select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )
        )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all columns, deduplicated by id and text."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, scheme)
        .filter(~col("kept"))
        .select("doc_id")
    )
    duplicate_keys = (
        wrap_rows_in_struct(documents)
        .select("document", "document.doc_id")
        .join(duplicate_ids, "doc_id", "left_semi")
    )
    return (
        wrap_rows_in_struct(documents)
        .dropDuplicates(["document"])
        .join(duplicate_keys, "document", "left_anti")
        .select("row.*")
    )
