"""Test the log models on entries after the training cutoff and on synthetic logs with injected patterns."""

import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql.functions import col, desc, when

from strandwatch.functions.clock import DAY, datetime_to_seconds
from strandwatch.models import log_rhythms, log_templates, log_wording
from strandwatch.operators.logs.entries import log_entries
from strandwatch.plans import inputs
from strandwatch.plans.inputs import TRAINING_CUTOFF
from strandwatch.plans.logs import learning
from tests.comparing import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.made_up_tables import START_TIME, create_dataframe, format_log_line

CUT_OFF_SECONDS = datetime_to_seconds(TRAINING_CUTOFF)


def create_log_entries_df(spark, events: list[tuple[datetime, str, str]]):
    rows = [
        ("input", 0, offset, time, None, format_log_line(6, time, host, message=text))
        for offset, (time, host, text) in enumerate(events)
    ]
    return log_entries(create_dataframe(spark, "syslog_records", rows + rows[:3]), 2024)


def test_severity_prediction_is_accurate_without_label_leakage(spark, medium_dir):
    predictions_df = learning.severity_from_text(spark, medium_dir)
    actual, predicted = np.transpose(
        collect_rows(predictions_df.select("severity", "predicted_severity"))
    )
    assert (
        len(actual) >= 1000
        and np.mean(actual == predicted) >= 0.9
        and np.mean(predicted[actual <= 3] <= 3) >= 0.85
    )

    masked_severity = when(col("second") >= CUT_OFF_SECONDS, 0).otherwise(
        col("severity")
    )
    entries_df = inputs.entries(spark, medium_dir).withColumn(
        "severity", masked_severity
    )
    assert_rows_equal(
        log_wording.predict_severity(entries_df, TRAINING_CUTOFF).drop("severity"),
        predictions_df.drop("severity"),
    )


def test_severity_prediction_uses_default_without_training_data(spark, awkward_dir):
    predictions_df = log_wording.predict_severity(
        inputs.entries(spark, awkward_dir), datetime(2024, 1, 1)
    )
    expected_sql = "-- with: entries\nSELECT topic, partition_no, msg_offset, severity, 6 FROM entries"
    assert_rows_equal(predictions_df, fetch_sql_rows(expected_sql, awkward_dir))


def test_warnings_followed_by_alerts_rank_higher_without_data_leakage(
    spark, medium_dir
):
    warnings = learning.alert_early_warning(spark, medium_dir).collect()
    positive_risks, negative_risks = (
        np.array([row.risk for row in warnings if row.followed == label])
        for label in (True, False)
    )
    assert (
        min(len(positive_risks), len(negative_risks)) >= 50
        and np.mean(positive_risks[:, None] > negative_risks) >= 0.9
    )

    truncated_df = inputs.entries(spark, medium_dir).filter(
        col("second") < CUT_OFF_SECONDS + DAY
    )
    earlier_predictions = collect_rows(
        log_wording.predict_alerts(truncated_df, TRAINING_CUTOFF).drop("followed")
    )
    assert earlier_predictions and set(earlier_predictions) < {
        (*row[:3], row.risk) for row in warnings
    }


def test_warning_followed_label_matches_sql(spark, awkward_dir):
    expected_sql = """-- with: entries
        SELECT topic, partition_no, msg_offset, EXISTS (
            SELECT 1 FROM entries a
            WHERE a.host = w.host AND a.severity <= 3 AND date_diff('second', w.ts, a.ts) BETWEEN 1 AND 600)
        FROM entries w WHERE severity = 4 AND ts >= '2024-03-04'"""
    warnings_df = learning.alert_early_warning(spark, awkward_dir)
    assert_rows_equal(
        warnings_df.filter("risk BETWEEN 0 AND 1").drop("risk"),
        fetch_sql_rows(expected_sql, awkward_dir),
    )


def test_forecast_beats_weekly_mean_baseline_without_data_leakage(spark, medium_dir):
    hourly_means_sql = """-- with: entries
        SELECT topic, count(*) / 168 FROM entries WHERE ts >= '2024-02-26' AND ts < '2024-03-04' GROUP BY topic"""
    means = dict(fetch_sql_rows(hourly_means_sql, medium_dir))
    forecast_df = learning.log_volume_forecast(spark, medium_dir)
    rows = forecast_df.collect()
    assert len(rows) == 48 * len(means) and min(row.forecast for row in rows) >= 0
    error = sum(abs(row.n_entries - row.forecast) for row in rows)
    assert error <= 0.7 * sum(abs(row.n_entries - means[row.topic]) for row in rows)

    history_df = inputs.entries(spark, medium_dir).filter(
        col("second") < CUT_OFF_SECONDS
    )
    assert_rows_equal(
        log_rhythms.forecast_volume(history_df, TRAINING_CUTOFF).drop("n_entries"),
        forecast_df.drop("n_entries"),
    )


def test_forecast_includes_actual_counts(spark, awkward_dir):
    expected_sql = """-- with: entries
        SELECT topic, date_trunc('hour', ts), count(*) FROM entries
        WHERE ts >= '2024-03-04' AND ts < '2024-03-06' GROUP BY ALL"""
    forecast_df = learning.log_volume_forecast(spark, awkward_dir)
    assert_rows_equal(
        forecast_df.filter("n_entries > 0 AND forecast >= 0").drop("forecast"),
        fetch_sql_rows(expected_sql, awkward_dir),
    )


def test_forecast_is_robust_to_historical_spike(spark):
    baseline_events = [
        (TRAINING_CUTOFF - timedelta(minutes=6 * n), "web-1", "ok")
        for n in range(1, 1681)
    ]
    forecast_df = log_rhythms.forecast_volume(
        create_log_entries_df(spark, baseline_events + baseline_events[900:901] * 2000),
        TRAINING_CUTOFF,
    )
    assert [9 < row.forecast < 14 for row in forecast_df.collect()] == [True] * 48


def test_forecast_uses_history_older_than_one_week(spark):
    old_events = [
        (TRAINING_CUTOFF - timedelta(days=7, minutes=6 * n), "web-1", "ok")
        for n in range(1, 1681)
    ]
    forecast_df = log_rhythms.forecast_volume(
        create_log_entries_df(spark, old_events), TRAINING_CUTOFF
    )
    assert [3 < row.forecast < 5 for row in forecast_df.collect()] == [True] * 48


def test_far_future_outlier_adds_only_one_host_hour(spark):
    events = [
        (START_TIME + timedelta(hours=hour), host, "ok")
        for hour in (0, 1, 4)
        for host in ("web-1", "web-2")
    ]
    outlier = (START_TIME + timedelta(days=250), "web-1", "ok")
    assert (
        log_rhythms.score_host_hours(
            create_log_entries_df(spark, [*events, outlier])
        ).count()
        == 2 * 5 + 1
    )


def test_spike_outage_and_message_mix_anomalies_score_highest(spark):
    rng, events = random.Random(6), []
    spike = ("web-1", 51)
    outage = ("web-2", 86)
    mix_anomaly = ("db-3", 108)
    for host, baseline_message in (
        ("web-1", "served 1 page"),
        ("web-2", "served 1 page"),
        ("db-3", "flushed 1 page"),
    ):
        for hour in range(7 * 24):
            time = datetime(2024, 2, 26) + timedelta(hours=hour)
            n = {spike: 40, outage: 0}.get(
                (host, hour), (40 if 8 <= time.hour < 20 else 5) + rng.randint(-2, 2)
            )
            messages = (
                ["served 2 page"]
                if (host, hour) == mix_anomaly
                else [baseline_message, baseline_message, "heartbeat"]
            )
            events += [(time, host, rng.choice(messages)) for _ in range(n)]
    scores = (
        log_rhythms.score_host_hours(create_log_entries_df(spark, events))
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert len(scores) == 3 * 7 * 24 and sum(row.n_entries for row in scores) == len(
        events
    )
    top_scores = {
        (row.host, (row.hour_start - datetime(2024, 2, 26)) // timedelta(hours=1)): row
        for row in scores[:3]
    }
    assert (
        top_scores[spike].volume_score > 6
        and top_scores[outage].volume_score < -6
        and top_scores[mix_anomaly].mix_score > 6
    )
    assert (
        top_scores[mix_anomaly].oddest_message == "app: served <*> page"
        and scores[3].anomaly_score < 4
    )


def test_every_hour_with_entries_has_finite_score(spark, awkward_dir):
    expected_sql = """-- with: entries
        SELECT host, date_trunc('hour', ts), count(*), count(*) FILTER (severity <= 3) FROM entries GROUP BY ALL"""
    scores = learning.host_anomaly_scores(spark, awkward_dir).collect()
    assert np.isfinite([row.anomaly_score for row in scores]).all()
    assert_rows_equal(
        [row[:4] for row in scores if row.n_entries],
        fetch_sql_rows(expected_sql, awkward_dir),
    )


def test_template_mining_detects_variables_without_digits(spark):
    users = ["ann", "bo", "cy", "di"]
    resources = ["stock", "media", "billing"]
    expected = {
        f"user {user} may read {resource}": "user <*> may read <*>"
        for user in users
        for resource in resources
    }
    expected |= {
        "task a61 done in 3 s": "task <*> done in <*> s",
        "task  fade done in 9 s ": "task <*> done in <*> s",
    }
    expected |= {
        "fault" + " at f.py:7" * depth: "fault (at <*>)+" for depth in (3, 4, 3000)
    }
    unmerged = [
        "link is up",
        "link is down",
        "started",
        "stopped",
        "paused",
        "disk full",
        "disk gone",
        "disk slow",
        "",
    ]
    expected |= dict(zip(unmerged, unmerged))
    templated_df = log_templates.assign_templates(
        create_log_entries_df(spark, [(START_TIME, "web-1", text) for text in expected])
    )
    assert_rows_equal(
        templated_df.select("msg_offset", "template"),
        list(enumerate(expected.values())),
    )


def test_templates_and_parameters_reconstruct_every_message(spark, awkward_dir):
    def render_template(row) -> str:
        values = iter(row.parameters)
        return " ".join(
            next(values) if token == "<*>" else token
            for token in row.template.split(" ")
        )

    templated_rows = learning.log_template_mining(spark, awkward_dir).collect()
    expected_sql = """-- with: entries
        SELECT DISTINCT topic, partition_no, msg_offset, program,
            trim(regexp_replace(coalesce(message, r.msg_value), ' +', ' ', 'g'), ' ')
        FROM syslog_records r LEFT JOIN entries USING (topic, partition_no, msg_offset) WHERE r.msg_value != ''
    """
    assert_rows_equal(
        [(*row[:4], render_template(row)) for row in templated_rows],
        fetch_sql_rows(expected_sql, awkward_dir),
    )
