from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from strandwatch.llm.source_mixing import (
    assign_cyclic_weights,
    mix_sources,
    build_mixed_documents,
    permute,
    count_sampled_words,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_prose, split_words

SOURCES = ["B", "a", "hot", "é", "￿", "𝛑", None]
ROWS = [
    *(
        (n, generate_prose(5 + 7 * n % 90, n), "hot" if n % 2 else SOURCES[n % 7])
        for n in range(140)
    ),
    *((200 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(300, generate_prose(40, 1), "B")] * 2,
    (None, generate_prose(3000, 2), "é"),
    (301, None, "without words"),
]


def reference_targets() -> dict:
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights[s] for s in sizes if s not in capped_targets
        )
        next_capped_targets = {
            source: 2 * size
            for source, size in sizes.items()
            if weights[source] * words_per_weight > 2 * size
        }
        if next_capped_targets == capped_targets:
            return {
                source: (
                    size,
                    capped_targets.get(source, weights[source] * words_per_weight),
                )
                for source, size in sizes.items()
            }
        capped_targets = next_capped_targets


def build_small_mix(documents):
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, (5, 2, 1)),
        share=1.5,
        block_words=16,
        shard_blocks=20,
    )


@pytest.fixture(scope="module")
def documents(spark):
    return frame(spark, ROWS, "doc_id bigint, text string, source string").withColumn(
        "size", lit("own")
    )


@pytest.fixture(scope="module")
def mix(documents):
    return build_small_mix(documents)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutations_are_key_dependent_bijections(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (10, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or np.mean(first == second) < 0.3


def test_sources_meet_targets_without_exceeding_document_sampling_cap(mix):
    rows = count_sampled_words(mix).collect()
    targets = reference_targets()
    assert_rows_equal(
        [(row.doc_id, row.size, row.source) for row in rows],
        [(n, len(split_words(t)), s) for n, t, s in ROWS],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    for source, (size, target) in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)


def test_shards_are_balanced_with_mixed_sources_and_contiguous_blocks(mix):
    blocks = defaultdict(list)
    for piece in mix.pieces.orderBy("block_offset").collect():
        assert piece.block_offset == sum(
            previous.length for previous in blocks[piece.shard, piece.slot]
        )
        blocks[piece.shard, piece.slot].append(piece)
    length_counts = Counter(
        sum(piece.length for piece in pieces) for pieces in blocks.values()
    )
    assert max(length_counts) == 16 and len(blocks) - length_counts[16] <= 2 * len(
        SOURCES
    )
    blocks_per_shard = Counter(shard for shard, _ in blocks)
    assert (
        len(blocks_per_shard) > 32
        and max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 2
    )
    assert all(slot < blocks_per_shard[shard] for shard, slot in blocks)
    assert len(
        {(shard, pieces[0].source_key) for (shard, _), pieces in blocks.items()}
    ) > 3 * len(blocks_per_shard)


def test_mix_is_independent_of_row_order(documents, mix):
    assert_rows_equal(
        build_small_mix(documents.orderBy(desc("doc_id")).repartition(3)).pieces,
        mix.pieces,
    )


def test_mixed_documents_contain_exactly_the_sampled_words(documents, mix):
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    actual_counts = Counter()
    expected_counts = Counter()
    for row in build_mixed_documents(documents, mix).collect():
        assert row.text in texts[row.doc_id] and row.size == "own"
        actual_counts[row.doc_id] += len(split_words(row.text))
    for row in count_sampled_words(mix).collect():
        expected_counts[row.doc_id] += row.taken
    assert actual_counts == expected_counts
