"""Test that occurrence spectra are exact and that task size stays bounded as the input grows."""

import random
import re
from collections import Counter

import pytest

from strandwatch.operators import spectra
from strandwatch.operators.sequences.proteins import peptide_spectrum
from tests.comparing import assert_rows_equal, physical_plan
from tests.made_up_tables import STANDARD_CODE


@pytest.mark.parametrize("bits", [1, 12, 36, 63])
def test_spectrum_matches_brute_force_with_hot_key(spark, bits):
    rng = random.Random(bits)
    values = [0, 2**bits - 1, *(rng.getrandbits(bits) for _ in range(3000))]
    arrays = [
        [],
        values,
        [values[2]] * 70_000,
        *(rng.choices(values, k=n) for n in range(120)),
    ]
    df = spark.createDataFrame(
        [(numbers,) for numbers in arrays], "numbers array<bigint>"
    )
    expected = Counter(
        Counter(number for numbers in arrays for number in numbers).values()
    )
    assert_rows_equal(
        spectra.occurrence_spectrum(df, "numbers", bits, 80_000), list(expected.items())
    )


def test_counts_are_merged_across_runs_within_task(spark):
    n_rows = spectra.NUMBERS_PER_RUN // 200
    df = spark.range(3 * n_rows, numPartitions=1).selectExpr(
        f"id % {n_rows} * 100 AS first"
    )
    df = df.selectExpr("sequence(first, first + 99) AS numbers")
    assert_rows_equal(
        spectra.occurrence_spectrum(df, "numbers", 36, 300 * n_rows),
        [(3, 100 * n_rows)],
    )


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    def get_partition_count(n_lines: int) -> int:
        line_expr = "if(id = 0, '>', repeat('ACGT', 25)) AS line"
        lines_df = spark.range(n_lines).selectExpr(
            "1L AS file_id", "id AS line_no", line_expr
        )
        plan = physical_plan(peptide_spectrum(lines_df, STANDARD_CODE))
        assert "keys=[peptide" not in plan
        return int(
            re.search(
                r"hashpartitioning\(bucket#\w+, (\d+)\), REPARTITION_BY_NUM", plan
            )[1]
        )

    monkeypatch.setattr(spectra, "NUMBERS_PER_TASK", 100)
    assert [get_partition_count(n_lines) for n_lines in (1000, 10_000)] == [
        1000,
        10_000,
    ]
