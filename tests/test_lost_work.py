"""Test that results can be recomputed after losing executor shuffle files and cached blocks."""

import pytest

from strandwatch.plans.catalog import discover_queries
from strandwatch.sources.storage import materialize, get_shared_folder
from tests.comparing import assert_rows_equal, collect_rows


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle outputs and remove all cached blocks, as Spark does when an executor is lost."""
    context = spark.sparkContext._jsc.sc()
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        context.env().blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    ["count_frames_wide", "open_reading_frames", "alert_cascades", "alert_context"],
)
def test_result_is_recomputed_after_executor_loss(spark, awkward_dir, name):
    result_df = discover_queries()[name](spark, awkward_dir)
    expected = collect_rows(result_df)
    simulate_executor_loss(spark)
    assert expected
    assert_rows_equal(result_df, expected)


def test_materialize_truncates_lineage_using_shared_storage(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )
