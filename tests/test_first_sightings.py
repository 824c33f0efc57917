"""Tests for streaming deduplication of lines by hash."""

from pyspark.sql.functions import col, expr, when

from strandwatch.streaming.redelivery import deduplicate_lines
from strandwatch.streaming.runs import StreamRun
from tests.comparing import session_settings


def test_deduplicates_before_state_store_and_keeps_state_small_for_long_lines(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landed")
    run = StreamRun(str(tmp_path / "run"))
    output_rows = []
    # Synthetic lines of 32,000 hex digits, which no state store could compress to much less than half their size.
    long_line = expr(
        "array_join(transform(sequence(1, 500), n -> sha2(concat(id, ' ', n), 256)), '')"
    )
    lines_df = spark.range(0, 5000, 1, 1).select(
        when(col("id") % 50 == 0, long_line).otherwise("flood").alias("line")
    )

    def append_and_process() -> dict:
        lines_df.write.mode("append").parquet(landing_dir)
        deduplicated_df = deduplicate_lines(
            spark.readStream.schema("line string").parquet(landing_dir)
        )
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
        ):
            query = run.for_each_batch(
                deduplicated_df,
                lambda batch_df, _: output_rows.extend(batch_df.collect()),
            )
            query.awaitTermination()
        return query.lastProgress.stateOperators[0].customMetrics

    assert append_and_process()["numDroppedDuplicateRows"] == 0
    assert append_and_process()["numDroppedDuplicateRows"] == 101
    assert sorted(output_rows) == sorted(set(lines_df.collect()))
    state_paths = (tmp_path / "run" / "checkpoint" / "state").rglob("*")
    assert sum(path.stat().st_size for path in state_paths if path.is_file()) < 200_000
