"""Cross-check the hash-based corpus queries against reference SQL that compares the documents' words directly."""

import duckdb

from strandwatch.llm import queries
from strandwatch.llm.cross_checks import NEAR_DUPLICATE_DOCUMENTS_SQL, WORD_COUNTS_SQL
from strandwatch.llm.tables import read_corpus_table
from tests.comparing import assert_rows_equal


def run_sql(spark, statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.register(
            "documents", read_corpus_table(spark, data_dir, "documents").toArrow()
        )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def test_near_duplicate_documents_match_reference_sql(spark, medium_dir):
    columns, expected = run_sql(spark, NEAR_DUPLICATE_DOCUMENTS_SQL, medium_dir)
    result = queries.near_duplicate_documents(spark, medium_dir)
    assert result.columns == columns and {kept for *_, kept in expected} == {
        True,
        False,
    }
    assert_rows_equal(result, expected)


def test_word_counts_match_reference_sql(spark, medium_dir):
    columns, expected = run_sql(spark, WORD_COUNTS_SQL, medium_dir)
    assert {failed for *_, failed in expected} == {True, False}
    assert_rows_equal(
        queries.compression_quality(spark, medium_dir).select(columns), expected
    )
