import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from strandwatch.llm import near_dedup
from strandwatch.llm.near_dedup import (
    MinHashScheme,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    meets_jaccard_threshold,
    connected_components,
    generate_prose,
    split_words,
)


def shingles(text: str | None) -> set:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def test_matches_brute_force_when_hot_group_spans_many_tiles(spark, monkeypatch):
    hot_text = generate_prose(200, 1)
    numeric_words = [str(n) for n in range(104)]
    edit_chain = [generate_prose(100, 2)]
    for seed in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, seed))
    texts = [
        *(apply_random_edits(hot_text, 1 + n % 6, n) for n in range(120)),
        *edit_chain,
        *(
            " ".join(words)
            for words in (numeric_words, numeric_words[:89], numeric_words[16:])
        ),
        *EDGE_CASE_TEXTS * 2,
        *("Few  Words\n", "few words", "few words more", "École", "école"),
        *(
            generate_prose(30_000, 3),
            apply_random_edits(generate_prose(30_000, 3), 9, 1),
        ),
    ]
    shingle_sets = dict(enumerate(map(shingles, texts)))
    groups = connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair), 85)
        ),
    )
    assert (groups[130], groups[131]) == (129, 131) and 20 < len(
        {groups[n] for n in range(120)}
    ) < 100

    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 8 * near_dedup.LEAST_WEIGHT)
    rows = [*enumerate(texts), (5, texts[5]), (None, hot_text)]
    expected = [
        (n, len(shingle_sets[n]), groups[n], groups[n] == n) for n in [*shingle_sets, 5]
    ] + [(None, 196, None, True)]
    assert_rows_equal(
        find_near_duplicate_groups(frame(spark, rows), MinHashScheme(threshold=0.85)),
        expected,
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(100, 1)
    rows = [
        (2, text),
        (2, text),
        (3, apply_random_edits(text, 1, 1)),
        (4, None),
        (5, None),
        (None, "no id"),
    ]
    documents = frame(spark, rows).withColumns({"kept": lit(False), "document": lit(1)})
    assert_rows_equal(
        drop_near_duplicates(documents), [(*rows[n], False, 1) for n in (0, 3, 4, 5)]
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("n_shared", [0, 500, 900])
def test_jaccard_estimates_correct_for_random_collisions(bits, n_shared):
    scheme, estimates = MinHashScheme(bits=bits), []
    for hashes in np.random.default_rng(1).integers(
        2**64, size=(40, 1000), dtype=np.uint64
    ):
        n_exclusive = (1000 - n_shared) // 2
        signatures = scheme.pack(
            scheme.minima([hashes[n_exclusive:], hashes[:-n_exclusive]])
        )
        estimates.append(scheme.estimate(signatures[:1], signatures[1:])[0, 0])
    assert signatures.shape == (2, 256 * bits // 8)
    assert np.mean(estimates) == pytest.approx(n_shared / 1000, abs=0.03)
