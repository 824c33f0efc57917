"""Models trained on the captured logs."""

from pyspark.sql import DataFrame, SparkSession

from strandwatch.models import log_rhythms, log_templates, log_wording
from strandwatch.operators.logs.entries import log_messages
from strandwatch.operators.scaling import repartition_if_needed
from strandwatch.plans.inputs import LOG_YEAR, TRAINING_CUTOFF, entries, syslog_records


def severity_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent message's severity from its text, to find those logged at too low a level to alert."""
    return log_wording.predict_severity(entries(spark, data_dir), TRAINING_CUTOFF)


def alert_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent warning is followed by an alert on its host within ten minutes."""
    return log_wording.predict_alerts(entries(spark, data_dir), TRAINING_CUTOFF)


def log_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's hourly volume two days ahead and return it with the actual volume."""
    return log_rhythms.forecast_volume(entries(spark, data_dir), TRAINING_CUTOFF)


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores for each host against its baseline activity pattern and message distribution."""
    return log_rhythms.score_host_hours(entries(spark, data_dir))


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log line, including malformed ones, with its mined message template and parameter values."""
    return log_templates.assign_templates(
        log_messages(repartition_if_needed(syslog_records(spark, data_dir)), LOG_YEAR)
    )
