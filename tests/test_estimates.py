"""Tests that sampling and sketch estimates stay within their stated error bounds of the exact counts."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strandwatch.operators.logs import sketches
from strandwatch.operators.sequences.count_variants import estimate_counts_from_sample
from strandwatch.operators.sequences.proteins import estimate_distinct_peptides
from strandwatch.operators.sequences.tallies import LONG_LINE_LENGTH
from strandwatch.plans.logs import analysis, audits
from strandwatch.plans.sequences import counts
from tests.comparing import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.made_up_tables import (
    STANDARD_CODE,
    create_dataframe,
    number_lines,
    random_bases,
)

DATA_DIR_FIXTURES = ["awkward_dir", "medium_dir"]


def extract_peptides(line: str) -> list[str]:
    symbols = [
        STANDARD_CODE.get(line[start : start + 3], "**")[1]
        for start in range(len(line) - 2)
    ]
    peptides = (
        "".join(symbols[start : start + 24 : 3]) for start in range(len(symbols) - 21)
    )
    return [peptide for peptide in peptides if "*" not in peptide]


def generate_entries(spark, n_rows: int, **column_exprs):
    """Generate log entries with only a record key and the columns given as SQL expressions."""
    key_columns = {
        "topic": lit("input"),
        "partition_no": lit(0),
        "msg_offset": col("id"),
    }
    return spark.range(n_rows).withColumns(
        key_columns | {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def test_ten_percent_sample_estimates_counts_within_error_bounds(spark, medium_dir):
    exact_counts = fetch_sql_rows(
        "-- with: drop_zero_counts\nSELECT amino_acid, frame, n FROM drop_zero_counts",
        medium_dir,
    )
    estimates = collect_rows(counts.sampled_amino_acid_counts(spark, medium_dir))
    for (name, frame, n), (*key, estimate, std_error) in zip(
        sorted(exact_counts), sorted(estimates), strict=True
    ):
        assert key == [name, frame] and estimate % 10 == 0
        assert abs(estimate - n) < 5 * std_error < n / 2


def test_sampling_is_deterministic_and_std_error_uses_whole_line_counts(spark):
    n_repeats = 2 * LONG_LINE_LENGTH // 3 + 7
    lines_df = create_dataframe(
        spark,
        "fasta_lines",
        number_lines(1, ["ATGNNN" * n_repeats, "TGGNNNTGG", ">CAT"] * 40),
    )
    estimates_df = estimate_counts_from_sample(lines_df, STANDARD_CODE, seed=5)
    assert_rows_equal(
        estimates_df,
        estimate_counts_from_sample(lines_df.repartition(5), STANDARD_CODE, seed=5),
    )
    counts_per_line = {("Methionine", 1): n_repeats, ("Tryptophan", 1): 2}
    assert estimates_df.count() == 63
    for name, frame, estimate, std_error in estimates_df.collect():
        assert (estimate > 0) == ((name, frame) in counts_per_line)
        assert std_error == pytest.approx(
            math.sqrt(9 * estimate * counts_per_line.get((name, frame), 0))
        )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_distinct_peptides(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    peptide_counts = defaultdict(Counter)
    lines_sql = "SELECT organism, line FROM fasta_lines LEFT JOIN fasta_files USING (file_id) WHERE line NOT LIKE '>%'"
    for organism, line in fetch_sql_rows(lines_sql, data_dir):
        peptide_counts[organism or "unknown"].update(extract_peptides(line))
    result = counts.approx_distinct_peptides(spark, data_dir).collect()
    assert {row.organism: row.n_occurrences for row in result} == {
        name: counter.total() for name, counter in peptide_counts.items() if counter
    }
    assert all(
        row.n_distinct == pytest.approx(len(peptide_counts[row.organism]), rel=0.04)
        for row in result
    )


def test_distinct_peptide_estimate_handles_duplicate_and_long_lines(spark):
    sequence = random_bases(random.Random(4), 4 * LONG_LINE_LENGTH + 5)
    files_df = create_dataframe(spark, "fasta_files", [])
    baseline, with_duplicates = (
        estimate_distinct_peptides(
            create_dataframe(spark, "fasta_lines", number_lines(1, [sequence] * n)),
            files_df,
            STANDARD_CODE,
        ).first()
        for n in (1, 3)
    )
    assert (
        baseline.n_occurrences == len(extract_peptides(sequence))
        and with_duplicates.n_occurrences == 3 * baseline.n_occurrences
    )
    assert with_duplicates.n_distinct == baseline.n_distinct


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_alerting_host_counts_are_exact_at_low_cardinality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """-- with: alerts
        SELECT program, log_date, count(*), count(DISTINCT host),
               (SELECT count(DISTINCT host) FROM alerts w
                WHERE w.program = a.program AND w.log_date BETWEEN a.log_date - 6 AND a.log_date)
        FROM alerts a GROUP BY program, log_date"""
    assert_rows_equal(
        analysis.approx_alerting_hosts(spark, data_dir),
        fetch_sql_rows(exact_sql, data_dir),
    )


def test_alerting_host_counts_are_within_tolerance_at_high_cardinality(spark):
    log_date_expr = "DATE '2024-03-01' + int(id div 75000)"
    alerts_df = generate_entries(
        spark, 150_000, program="''", log_date=log_date_expr, host="string(id % 100000)"
    )
    daily_estimates = (
        sketches.estimate_alerting_hosts(alerts_df).orderBy("log_date").collect()
    )
    assert [row.hosts_day for row in daily_estimates] == pytest.approx(
        [75_000, 75_000], rel=0.04
    )
    assert [row.hosts_week for row in daily_estimates] == pytest.approx(
        [75_000, 100_000], rel=0.04
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_delivery_lag_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lags = defaultdict(list)
    for topic, arrival_time, event_time in fetch_sql_rows(
        "-- with: entries\nSELECT topic, msg_time, ts FROM entries", data_dir
    ):
        lags[topic, arrival_time.date()].append(
            (arrival_time - event_time) // timedelta(milliseconds=1)
        )
    result = audits.approx_delivery_lag(spark, data_dir).collect()
    assert len(result) == len(lags)
    for topic, day, n, *quantiles, max_lag in result:
        sorted_lags = sorted(lags[topic, day])
        assert (n, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            assert any(
                abs(rank - probability * n) <= 0.002 * n + 1
                for rank, x in enumerate(sorted_lags, 1)
                if x == lag
            )


def assert_frequent_items(result_df, exact_counts: Counter) -> None:
    total = exact_counts.total()
    rows_by_item = {(row.program, row.message): row for row in result_df.collect()}
    assert {item for item, n in exact_counts.items() if 1000 * n >= total} <= set(
        rows_by_item
    )
    for item, row in rows_by_item.items():
        assert row.n_entries == total
        assert (
            exact_counts[item] >= total / 2000
            and abs(row.estimate - exact_counts[item]) <= total / 2000
        )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_frequent_messages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = Counter(
        fetch_sql_rows(
            "-- with: entries\nSELECT program, message FROM entries", data_dir
        )
    )
    assert_frequent_items(
        analysis.approx_frequent_messages(spark, data_dir), exact_counts
    )


def test_frequent_messages_when_cardinality_exceeds_sketch_capacity(spark):
    entries_df = generate_entries(
        spark,
        400_000,
        program="'app'",
        message="if(id < 40000, 'a:' || id % 100, string(id))",
    )
    exact_counts = Counter(
        ("app", f"a:{n % 100}" if n < 40_000 else str(n)) for n in range(400_000)
    )
    assert_frequent_items(sketches.find_frequent_messages(entries_df), exact_counts)
