import re
from itertools import combinations

import pytest
from pyspark.sql.functions import expr, lit

from strandwatch.llm import line_dedup, steps
from strandwatch.llm.line_dedup import remove_similar_lines
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    meets_jaccard_threshold,
    connected_components,
    generate_prose,
    split_words,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    first_seen = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        for line_no, line in enumerate((text or "").split("\n")):
            if split_words(line):
                first_seen.setdefault(line, (len(first_seen), doc_id, line_no))
    shingle_sets = {position: shingles(line) for line, position in first_seen.items()}
    edges = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 80)
    )
    retained_positions = {
        position[1:] for position in connected_components(shingle_sets, edges).values()
    }

    def deduplicate_lines(doc_id: int | None, text: str | None) -> tuple:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if not split_words(line) or (doc_id, line_no) in retained_positions
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return [deduplicate_lines(*row) for row in rows]


def test_matches_brute_force_without_udfs_when_hot_group_spans_many_tiles(
    spark, monkeypatch
):
    hot_line = generate_prose(60, 1, 99)
    edit_chain = [generate_prose(60, 2, 99)]
    for seed in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, seed))
    texts = [
        *(
            f"{generate_prose(12, 100 + n)}\n\n{apply_random_edits(hot_line, n % 7, n)}"
            for n in range(60)
        ),
        *edit_chain,
        *EDGE_CASE_TEXTS,
        "z" * 69_000,
        "twice\nonce\ntwice\n",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "once\nby nobody")]
    plans, write_table = [], steps.write_table

    def capture_plan_and_write(df, path):
        plans.append(physical_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", 4096)
    monkeypatch.setattr(steps, "write_table", capture_plan_and_write)

    conflicting_columns = {
        name: lit(name)
        for name in ("line", "node", "surplus", "row", "document", "n_lines")
    }
    deduplicated_df = remove_similar_lines(
        frame(spark, rows).withColumns(conflicting_columns)
    )
    expected = reference_line_dedup(rows)
    assert_rows_equal(
        deduplicated_df.where("row = 'row'").select(
            "doc_id", "text", "n_lines", "n_removed"
        ),
        expected,
    )
    assert (
        25 < sum(row[3] for row in expected[:60]) < 55
        and [row[3] for row in expected[60:69]] == [0] + [1] * 8
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, physical_plan(deduplicated_df)]),
    )


def test_finds_isolated_pairs_just_above_threshold(spark):
    lines = [generate_prose(10 + n % 90, n, 99) for n in range(3000)]
    pairs = [
        (line, apply_random_edits(line, 1 + len(line) // 170, n))
        for n, line in enumerate(lines)
    ]
    shingle_sets = {pair: [shingles(line) for line in pair] for pair in pairs}
    borderline_pairs = [
        pair
        for pair in pairs
        if meets_jaccard_threshold(*shingle_sets[pair], 80)
        and not meets_jaccard_threshold(*shingle_sets[pair], 83)
    ]
    deduplicated_df = remove_similar_lines(
        frame(spark, list(enumerate(map("\n".join, borderline_pairs))))
    )
    assert len(borderline_pairs) > 500 and deduplicated_df.where(
        "n_removed = 1"
    ).count() >= 0.99 * len(borderline_pairs)


def test_finds_duplicate_keys_without_shuffling_one_row_per_key(spark, capsys):
    value_expr = "CASE WHEN id % 5 = 0 THEN -1 WHEN id < 1000 THEN id div 5 * 5 WHEN id < 199000 THEN id ELSE id - 1000 END"
    df = spark.range(0, 200_000, 1, 4).selectExpr(f"xxhash64({value_expr}) AS key")
    duplicate_keys = line_dedup._find_duplicate_keys(df, "key", 200_000)
    expected = df.groupBy("key").count().where("count > 1").select("key").collect()
    assert (
        sorted(duplicate_keys.collect()) == sorted(expected) and len(expected) == 1001
    )
    duplicate_keys.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 20_000


def build_line_pairs(spark, pairs: list[tuple[str, str]]):
    lines = frame(
        spark,
        list(enumerate(line for pair in pairs for line in pair)),
        "node bigint, line string",
    )
    lines = steps.materialize(line_dedup._with_bitmaps(lines, 8))
    return (
        lines.where("node % 2 = 0")
        .alias("a")
        .join(lines.alias("b"), expr("a.node + 1 = b.node"))
    )


@pytest.mark.parametrize("percent", [10, 80])
def test_similarity_check_matches_exact_jaccard(spark, percent):
    lines = [generate_prose(8 + n % 80, n, 99) for n in range(400)]
    pairs = [
        (line, apply_random_edits(line, n % 5, n) + " more" * (n % 3))
        for n, line in enumerate(lines)
    ]
    pairs += [
        (a.replace(old, new), b.replace(old, new))
        for old, new in ("eé", "a𝛑", " _")
        for a, b in pairs[:150]
    ]
    pairs += [(a, b + "é") for a, b in pairs[:100]]
    pairs += [
        (" abc", "xxxxx abc"),
        ("abc", "abc"),
        ("é", "éé"),
        ("ab " * 50, "ab " * 9),
        ("12345678", "123456789"),
    ]
    similar_df = (
        build_line_pairs(spark, pairs)
        .where(line_dedup._is_similar(8, percent / 100))
        .select("a.node")
    )
    assert_rows_equal(
        similar_df,
        [
            (2 * n,)
            for n, pair in enumerate(pairs)
            if meets_jaccard_threshold(*map(shingles, pair), percent)
        ],
    )
    verification_nodes = [
        node
        for node in re.split("[:+]- ", physical_plan(similar_df))
        if "array_except" in node
    ]
    assert len(verification_nodes) == 1 and "Join " in verification_nodes[0]


def test_word_diff_classifies_pairs_away_from_threshold(spark):
    line = generate_prose(90, 1, 99)
    pairs = [(line, apply_random_edits(line, n_edits, 1)) for n_edits in range(12)]
    shingle_sets = {pair: [shingles(line) for line in pair] for pair in pairs}
    unambiguous_pairs = [
        pair
        for pair in pairs
        if meets_jaccard_threshold(*shingle_sets[pair], 83)
        or not meets_jaccard_threshold(*shingle_sets[pair], 79)
    ]
    result_df = build_line_pairs(spark, unambiguous_pairs).select(
        "a.node", line_dedup._is_similar_by_word_diff(8, 80, 100)
    )
    expected = [
        (2 * n, meets_jaccard_threshold(*shingle_sets[pair], 80))
        for n, pair in enumerate(unambiguous_pairs)
    ]
    assert_rows_equal(result_df, expected)
    assert {is_similar for _, is_similar in expected} == {True, False}


def test_trims_common_prefix_and_suffix_of_near_duplicates(spark):
    prefix = generate_prose(40, 1, 99) + " é𝛑 1234567"
    suffix = "7654321 𝛑é " + generate_prose(40, 2, 99)
    pairs = [
        (f"{prefix}old{suffix}", f"{prefix}newer{suffix}"),
        (prefix, f"{prefix}!"),
        ("a" * 20, "b" * 30),
    ]
    trimmed_rows = (
        build_line_pairs(spark, pairs)
        .orderBy("a.node")
        .select(line_dedup._trim_common_affixes(8))
        .collect()
    )
    expected = [
        ["1234567old7654321", "1234567newer7654321"],
        ["1234567", "1234567!"],
        ["a" * 20, "b" * 30],
    ]
    assert [row[0] for row in trimmed_rows] == expected


def test_counts_distinct_shingles_in_repetitive_lines(spark):
    lines = ["again and " * 900, "é𝛑" * 40, f"{generate_prose(30, 1, 99)} " * 3]
    bounds = line_dedup._with_bitmaps(
        frame(spark, list(enumerate(lines)), "node bigint, line string"), 8
    )
    sizes = [len(shingles(line)) for line in lines]
    assert_rows_equal(
        bounds.select("node", "n_least", "n_most"),
        [(n, size, size) for n, size in enumerate(sizes)],
    )


def test_similarity_check_matches_exact_jaccard_on_long_and_repetitive_lines(spark):
    lines = [generate_prose(100 + 10 * n, n, 99) for n in range(90)]
    pairs = [
        (line, apply_random_edits(line, len(line) // (70 + 20 * (n % 9)), n))
        for n, line in enumerate(lines)
    ]
    pairs += [
        (f"{a[:300]} " * (1 + n % 9), f"{b[:300]} " * (1 + n % 4))
        for n, (a, b) in enumerate(pairs)
    ]
    pairs += [(a.replace("a", "𝛑"), b.replace("a", "𝛑")) for a, b in pairs[::5]]
    expected = [meets_jaccard_threshold(*map(shingles, pair), 80) for pair in pairs]
    predicates = line_dedup._is_similar(8, 0.8).eqNullSafe(
        True
    ), line_dedup._is_dissimilar_by_hashes(8, 80, 100)
    actual, rejected_by_hash = zip(
        *build_line_pairs(spark, pairs).orderBy("a.node").select(*predicates).collect()
    )
    assert list(actual) == expected and 40 < sum(expected) < len(pairs) - 40
    assert sum(rejected_by_hash) > 0.8 * expected.count(False) and not any(
        map(all, zip(rejected_by_hash, expected))
    )


def test_finds_duplicate_keys_across_columns(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    df = frame(
        spark,
        [(min_long, 1), (max_long, min_long), (-1, -1), (2, max_long), (3, None)],
        "x bigint, y bigint",
    )
    assert_rows_equal(
        line_dedup._find_duplicate_keys(df, "key", 10),
        [(min_long,), (-1,), (max_long,)],
    )


def test_finds_duplicate_lines_in_two_scans(spark, monkeypatch):
    line = generate_prose(60, 1, 99)
    rows = [
        (1, f"{line}\ntwice"),
        (2, f"twice\n{apply_random_edits(line, 1, 1)}\nonce"),
    ]
    documents = steps.materialize(frame(spark, rows))
    plans = []
    write_table = steps.write_table

    def capture_plan_and_write(df, path):
        plans.append(physical_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(steps, "write_table", capture_plan_and_write)
    assert_rows_equal(remove_similar_lines(documents), reference_line_dedup(rows))
    assert sum("split(text" in plan for plan in plans) == 2
