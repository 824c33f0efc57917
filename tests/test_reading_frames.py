"""Test tokenization, codon lookups and counts against hand-computed and brute-force results."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from strandwatch.functions.triplet_coder import TripletCoder
from strandwatch.operators.sequences import frames, report_lines
from strandwatch.operators.sequences.codon_tables import (
    collect_genetic_code,
    standard_dictionary,
)
from strandwatch.operators.sequences.tallies import (
    LONG_LINE_LENGTH,
    sum_frames,
    count_partial_from_lines,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up_tables import (
    STANDARD_CODE,
    create_dataframe,
    number_lines,
    random_bases,
)


def create_lines_df(spark, texts):
    return create_dataframe(spark, "fasta_lines", number_lines(1, texts))


def brute_force_tokens(texts, prefixes):
    """Return ``(line_no, frame, token_no, token)`` for every token."""
    return [
        (line_no, frame, token_no, token)
        for line_no, text in enumerate(texts, 1)
        for frame in (1, 2, 3)
        for token_no, start in enumerate(range(frame - 4, len(text), 3))
        if (token := text[max(start, 0) : start + 3]) and (prefixes or token_no)
    ]


def test_wide_counts_match_worked_example(spark):
    counts_df = frames.wide_counts(
        create_lines_df(spark, ["AGGTGACACCGCAAGCCTTATATTAGC"]),
        standard_dictionary(spark),
    )
    assert collect_rows(report_lines.order_report(counts_df)) == [
        ("Alanine", 0, 1, 1),
        ("Arginine", 2, 0, 0),
        ("Aspartic acid", 0, 1, 0),
        ("Glutamine", 0, 0, 1),
        ("Glycine", 0, 1, 0),
        ("Histidine", 1, 0, 0),
        ("Isoleucine", 1, 1, 0),
        ("Leucine", 0, 2, 1),
        ("Lysine", 1, 0, 0),
        ("Proline", 1, 0, 1),
        ("Serine", 1, 1, 0),
        ("Stop codons", 1, 0, 1),
        ("Threonine", 0, 1, 1),
        ("Tyrosine", 1, 0, 1),
        ("Valine", 0, 0, 1),
    ]


def test_builtin_dictionary_matches_standard_genetic_code(spark):
    assert collect_genetic_code(standard_dictionary(spark)) == STANDARD_CODE


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.text("ACGTn é𝛑 ", max_size=300), min_size=5, max_size=30),
    prefixes=st.booleans(),
)
def test_tokenization_and_token_counts_match_brute_force(spark, texts, prefixes):
    rng = random.Random(0)
    texts = texts + [
        random_bases(rng, n) for n in (*range(6), *range(118, 126), *range(239, 245))
    ]
    texts += ["é" + text for text in texts[-14:]]
    expected = brute_force_tokens(texts, prefixes)
    assert_rows_equal(
        frames.split_reading_frames(
            create_lines_df(spark, texts), prefixes=prefixes
        ).drop("file_id"),
        expected,
    )

    counts_df = (
        frames.count_tokens(create_lines_df(spark, texts), prefixes=prefixes)
        .groupBy("frame", "codon")
        .sum("n")
    )
    assert_rows_equal(
        counts_df,
        [(*key, n) for key, n in Counter((row[1], row[3]) for row in expected).items()],
    )


def test_both_counters_count_all_codons_in_unwrapped_chromosome(spark):
    text = "é" + random_bases(random.Random(1), 40 * LONG_LINE_LENGTH + 1, "ACGTACGTN")
    counts = Counter((text[start : start + 3], start % 3) for start in range(len(text)))
    expected = [
        (codon, *(counts[codon, offset] for offset in range(3)))
        for codon in STANDARD_CODE
    ]
    lines_df = create_lines_df(spark, [text])
    native_counts_df = frames.count_tokens(lines_df).filter(
        col("codon").isin(*STANDARD_CODE)
    )
    assert_rows_equal(
        native_counts_df.groupBy("codon").agg(*frames.pivot_frames()), expected
    )
    partial_counts_df = count_partial_from_lines(
        lines_df, ["file_id"], TripletCoder.of_codons(STANDARD_CODE)
    )
    assert_rows_equal(partial_counts_df.groupBy("label").agg(*sum_frames()), expected)


def test_counts_match_for_raw_and_preaggregated_tokens(spark):
    lines_df = create_lines_df(spark, ["ATGNNNTAAC", "CCAT", "GCC", "atg", "", None])
    dictionary_df = standard_dictionary(spark)
    for tokens_df in (
        frames.split_reading_frames(lines_df),
        frames.count_tokens(lines_df),
    ):
        wide_df = frames.count_frames_wide(
            frames.translate_codons(tokens_df, dictionary_df)
        )
        per_frame_df = frames.count_per_frame(
            frames.match_codons(tokens_df, dictionary_df)
        )
        frame1_names = ["Alanine", "Methionine", "Proline", "Stop codons"]
        frame2_names = ["Asparagine", "Histidine"]
        assert_rows_equal(
            wide_df,
            [(name, 1, 0, 0) for name in frame1_names]
            + [(name, 0, 1, 0) for name in frame2_names],
        )
        matches = [(1, name, 1) for name in frame1_names] + [
            (2, name, 1) for name in frame2_names
        ]
        assert_rows_equal(
            per_frame_df, matches + [(frame, None, 0) for frame in (1, 2, 3)]
        )
        assert_rows_equal(frames.drop_zero_counts(per_frame_df), matches)


def test_split_reading_frames_selects_and_validates_frames(spark):
    tokens_df = frames.split_reading_frames(
        create_lines_df(spark, ["ACGTAC"]), frames=[2]
    )
    assert_rows_equal(tokens_df.select("frame", "codon"), [(2, "CGT"), (2, "AC")])
    with pytest.raises(ValueError, match="frames must be"):
        frames.split_reading_frames(tokens_df, frames=[0])


def test_report_lines_pad_by_bytes_without_truncation_and_support_large_counts(spark):
    rows = [
        ("Serine", 1, 1, 0),
        ("Stop codons", 2**40, 0, 1),
        ("Ácido", 3, 2, 1),
        ("acid", 0, 0, 1),
    ]
    wide_df = spark.createDataFrame(
        rows, "amino_acid string, rf1 long, rf2 long, rf3 long"
    )
    assert [
        row.report_line
        for row in report_lines.format_wide_report(
            report_lines.order_report(wide_df)
        ).collect()
    ] == [
        "Serine  \t1\t1\t0",
        "Stop codons\t1099511627776\t0\t1",
        "acid    \t0\t0\t1",
        "Ácido  \t3\t2\t1",
    ]
    per_frame_df = report_lines.format_frame_counts(
        wide_df.filter("rf1 > 5").withColumnRenamed("rf1", "n")
    )
    assert per_frame_df.first().report_line == "(Stop codons,1099511627776)"
