import pytest

from strandwatch.llm import sieves
from strandwatch.llm.sieves import apply_bloom_filter, with_bloom_filter_match


@pytest.mark.parametrize(
    ("most_words", "most_passing"), [(sieves.MOST_WORDS, 6000), (16, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(sieves, "MOST_WORDS", most_words)
    df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS key")
    filtered_df = apply_bloom_filter(df, df.filter("id < 2000").select("key"), "key")
    ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns and set(ids) >= set(range(2000))
    assert len(ids) == len(set(ids)) <= most_passing


def test_bloom_filter_match_flags_rows_without_dropping_any(spark):
    df = spark.range(10_000).selectExpr("id", "xxhash64(id) AS key")
    keys_df = df.filter("id < 200").select("key")
    flagged_df = with_bloom_filter_match(df, keys_df, "key", "passes")
    assert (
        flagged_df.columns == ["id", "key", "passes"] and flagged_df.count() == 10_000
    )
    assert sorted(flagged_df.filter("passes").drop("passes").collect()) == sorted(
        apply_bloom_filter(df, keys_df, "key").collect()
    )
