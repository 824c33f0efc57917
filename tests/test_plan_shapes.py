"""Test query scalability by inspecting the executed physical plans."""

import re

import pytest

from strandwatch.operators.logs.entries import RECORD_KEY
from strandwatch.operators.scaling import join_skewed, repartition_if_needed
from strandwatch.operators.sequences import frames
from strandwatch.plans import inputs
from strandwatch.plans.catalog import discover_queries
from tests.comparing import physical_plan, session_settings


def get_query_plan(spark, data_dir: str, name: str) -> str:
    result_df = discover_queries()[name](spark, data_dir)
    result_df.collect()
    return physical_plan(result_df)


def scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize(
    "name",
    ["count_frames_wide", "drop_zero_counts", "six_frame_counts", "legacy_count_drift"],
)
def test_reports_scan_only_line_column_once_without_python_udfs(spark, small_dir, name):
    plan = get_query_plan(spark, small_dir, name)
    assert [
        columns for columns in scanned_columns(plan) if "code_file" not in columns
    ] == [["line"]]
    assert "BroadcastHashJoin" in plan and "partial_count" in plan
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name",
    ["open_reading_frames", "best_reading_frame", "sequence_gaps", "stop_codon_track"],
)
def test_record_queries_scan_lines_once(spark, awkward_dir, name):
    # Use files that span multiple blocks; otherwise Spark would prune the summaries from the reported plan.
    assert scanned_columns(get_query_plan(spark, awkward_dir, name)) == [
        ["file_id", "line_no", "line"]
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("late_entry_profile", [*RECORD_KEY, "msg_value"]),
        ("topic_offset_audit", [*RECORD_KEY, "msg_value"]),
        ("alert_recovery_times", ["msg_value"]),
    ],
)
def test_ordered_log_queries_scan_once_with_column_pruning(
    spark, small_dir, name, columns
):
    assert scanned_columns(get_query_plan(spark, small_dir, name)) == [columns]


def test_encode_alerts_avoids_shuffles_and_python_udfs(spark, small_dir):
    plan = get_query_plan(spark, small_dir, "encode_alerts")
    assert scanned_columns(plan) == [["msg_value"]]
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_topic_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(topic,output)" in get_query_plan(spark, small_dir, "replay_alerts")


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_skewed_partition_is_split_when_aggregate_is_too_large_to_broadcast(spark, how):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS filler"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        joined_df = join_skewed(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], how
        ).distinct()
        assert len(joined_df.collect()) == 90_000 and "skew=true" in physical_plan(
            joined_df
        )


def test_skewed_join_can_broadcast_only_lookup_side(spark):
    joined_df = join_skewed(spark.range(-2, 3), spark.range(3_000_000), ["id"])
    assert "Broadcast" not in physical_plan(joined_df)
    assert sorted(row.id for row in joined_df.collect()) == [0, 1, 2]


def test_dictionary_join_does_not_shuffle_unaggregated_tokens(spark, small_dir):
    tokens_df = frames.split_reading_frames(inputs.fasta_lines(spark, small_dir))
    for lookup in (frames.translate_codons, frames.match_codons):
        plan = physical_plan(lookup(tokens_df, inputs.dictionary(spark, small_dir)))
        assert "BuildRight" in plan and "hashpartitioning" not in plan


def test_repartition_is_skipped_when_input_has_enough_partitions(spark):
    partitioned_df = spark.range(
        10_000, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert repartition_if_needed(partitioned_df) is partitioned_df


def test_frequent_message_sketch_uses_message_hashes(spark, small_dir):
    plan = get_query_plan(spark, small_dir, "approx_frequent_messages")
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert [keys for keys in shuffle_keys if "msg_offset" in keys] == [
        [*RECORD_KEY, "item"]
    ]
    assert re.search(r"AS item#\d+L", plan)


def test_organism_distances_use_single_join_without_aggregation(spark, small_dir):
    plan = get_query_plan(spark, small_dir, "organism_codon_distances")
    assert plan.count("Join") == 1 and "Aggregate" not in plan


def test_codon_tables_are_validated_in_parallel(spark, small_dir):
    plan = get_query_plan(spark, small_dir, "codon_table_validation")
    assert "Coalesce 1" not in plan and "hashpartitioning(code_file" in plan


def test_headers_are_filtered_before_repartitioning(spark, small_dir):
    plan = get_query_plan(spark, small_dir, "count_frames_wide")
    assert re.search(r"FileScan parquet \[line#\d+\].*DataFilters: \[\w", plan)
