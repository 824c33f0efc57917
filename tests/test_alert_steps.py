"""Tests for log parsing, alerts and topic patterns against known results. The malformed lines are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from strandwatch.functions.topic_patterns import TopicPattern
from strandwatch.operators.logs import alerts
from strandwatch.operators.logs.configs import AlertConfig
from strandwatch.operators.logs.entries import FIELDS, parse_syslog
from tests.comparing import assert_rows_equal
from tests.made_up_tables import (
    BROKEN_ALERTS,
    MALFORMED_LINES,
    create_dataframe,
    number_lines,
)


def create_lines_df(spark, lines):
    return create_dataframe(spark, "fasta_lines", number_lines(1, list(lines))).select(
        "line"
    )


def test_severity_is_parsed_from_first_character_only(spark):
    expected = {
        "0,x": 0,
        "7": 7,
        "10,x": 1,
        "8,x": None,
        "": None,
        None: None,
        "<3>": None,
        " 3": None,
        "３": None,
    }
    assert_rows_equal(
        alerts.with_severity(create_lines_df(spark, expected)), list(expected.items())
    )


@pytest.mark.parametrize("threshold", [0, 3, 7, 9])
def test_severity_threshold_is_inclusive(spark, threshold):
    alerts_df = alerts.build_alerts(create_lines_df(spark, "0123456789"), threshold)
    assert_rows_equal(
        alerts_df.select("severity"),
        [(severity,) for severity in range(8) if severity <= threshold],
    )


def test_label_styles(spark):
    lines_df = create_lines_df(spark, ["2,a", "3,b"])
    labels_by_style = {
        "corrected": ("crit", "err"),
        "compat": ("crit", " err"),
        "constant": ("alert:", "alert:"),
    }
    for style, (crit, err) in labels_by_style.items():
        expected = [(f'{{"{crit}":"2,a"}}',), (f'{{"{err}":"3,b"}}',)]
        assert_rows_equal(
            alerts.build_alerts(lines_df, style=style).select("alert"), expected
        )
    with pytest.raises(ValueError, match="label style"):
        alerts.build_alerts(lines_df, style="loud")


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text(), min_size=10, max_size=40))
def test_alerts_round_trip_as_compact_json(spark, texts):
    texts = [
        "3" + text for text in [*texts, '"\\/\b\f\n\r\t\x00\x1f\x7f é𝛑', '\\"' * 30_000]
    ]
    alerts_df = alerts.build_alerts(create_lines_df(spark, texts)).select(
        col("alert").alias("value")
    )
    for row in alerts.decode_alerts(alerts_df).collect():
        assert (
            row.value.lower()
            == json.dumps(
                {"err": row.line}, ensure_ascii=False, separators=(",", ":")
            ).lower()
        )
    assert_rows_equal(
        alerts.decode_alerts(alerts_df).select("label", "line"),
        [("err", text) for text in texts],
    )


def test_control_characters_are_escaped_in_upper_case_hex(spark):
    assert (
        alerts.build_alerts(create_lines_df(spark, ["0\x1f\t"])).first().alert
        == '{"emerg":"0\\u001F\\t"}'
    )


def test_decoding_requires_object_with_single_string_field(spark):
    payloads_df = create_lines_df(spark, BROKEN_ALERTS).toDF("value")
    decoded_df = alerts.decode_alerts(payloads_df).select(
        "decoded", "label", "line", "severity"
    )
    assert_rows_equal(decoded_df, [(False, None, None, None)] * len(BROKEN_ALERTS))


def test_malformed_lines_report_first_error_with_null_fields(spark):
    parsed_df = parse_syslog(create_lines_df(spark, MALFORMED_LINES), 2024, "line")
    assert_rows_equal(
        parsed_df,
        [
            (line, *[None] * len(FIELDS), error)
            for line, error in MALFORMED_LINES.items()
        ],
    )


def test_leap_day_is_valid_only_in_leap_years(spark):
    lines_df = create_lines_df(spark, ["3,07,Feb 29 23:59:59,web-1,app[7]:, a,b, "])
    expected_fields = (
        3,
        7,
        datetime(2024, 2, 29, 23, 59, 59),
        "web-1",
        "app[7]:",
        " a,b, ",
        None,
    )
    assert_rows_equal(
        parse_syslog(lines_df, 2024, "line").drop("line"), [expected_fields]
    )
    assert parse_syslog(lines_df, 2023, "line").first().error == "time"


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        ("input", ["input", "INPUT"]),
        ("in|input2", ["input2"]),
        (r"\Qedge.input", ["edge.input"]),
        ("(?x) out put # a comment", ["output"]),
        (r"\p{Alpha}++\d", ["input2"]),
        ("É", []),
    ],
)
def test_topic_patterns_use_java_regex_full_match_ignoring_ascii_case(
    spark, pattern, matching
):
    topics = ["input", "INPUT", "input2", "input\n", "edge.input", "output", "é"]
    compiled = TopicPattern(spark, pattern)
    assert [topic for topic in topics if compiled.matches_name(topic)] == matching
    assert_rows_equal(
        create_lines_df(spark, topics).filter(compiled.matches(col("line"))),
        [(topic,) for topic in matching],
    )


@pytest.mark.parametrize("pattern", ["input(", "a)|(b", "*", "[", "\\", "(?P<name>x)"])
def test_invalid_patterns_are_reported_without_raising(spark, pattern):
    assert AlertConfig("group", pattern, "output", 1, 3).problem(spark) == "pattern"
