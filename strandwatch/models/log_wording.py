"""Text classifiers that predict a log message's severity and whether an alert will follow it.

Messages are first grouped by their text with numbers masked. The models then train on the distinct texts,
weighted by count, which keeps the training set small regardless of log volume.
"""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    lit,
    log2,
    lower,
    split,
    zeroifnull,
)

from strandwatch.functions.clock import datetime_to_seconds
from strandwatch.functions.syslog import INFO, WARNING, mask_numbers
from strandwatch.models.training import Classifier
from strandwatch.operators.logs.entries import RECORD_KEY, deduplicate_records
from strandwatch.operators.scaling import join_skewed, assign_overlapping_periods
from strandwatch.sources.storage import materialize

N_HASH_FEATURES = 2**13


def _feature_text(*context: Column) -> Column:
    """Concatenate the program, any context tokens, and the message with numbers masked."""
    program = concat("program", lit(":"))
    return concat_ws(" ", program, *context, mask_numbers(col("message"))).alias(
        "wording"
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=N_HASH_FEATURES, binary=True
    )
    return hasher.transform(df.withColumn("words", split(lower("wording"), " "))).drop(
        "words"
    )


def _learn(df: DataFrame, label_col: str, penalty: float) -> Classifier:
    examples = _with_features(df.groupBy("wording", label_col).count())
    params = {"weightCol": "count", "regParam": penalty, "maxIter": 25, "tol": 1e-4}
    return Classifier.fit(examples, label_col, ["wording", label_col], **params)


def predict_severity(entries: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the severity of each entry at or after ``cutoff`` from its text, training on earlier entries."""
    is_train = col("second") < datetime_to_seconds(cutoff)
    classifier = _learn(
        deduplicate_records(entries.filter(is_train), "severity", _feature_text()),
        "severity",
        penalty=0.003,
    )
    holdout = _with_features(
        deduplicate_records(entries.filter(~is_train), "severity", _feature_text())
    )
    predictions = classifier.with_prediction(holdout, "predicted_severity").fillna(
        {"predicted_severity": INFO}
    )
    return predictions.select(*RECORD_KEY, "severity", "predicted_severity")


def predict_alerts(
    entries: DataFrame, cutoff: datetime, horizon: int = 600
) -> DataFrame:
    """For each warning at or after ``cutoff``, predict the ``risk`` of an alert on its host within ``horizon`` seconds.

    ``followed`` is the actual outcome. Features are the message text and the host's recent warning and alert
    counts up to that second. Training uses only warnings whose label window ended before the cutoff.
    """
    severity = col("severity")
    second = col("second")
    events = deduplicate_records(
        entries.filter(severity <= WARNING),
        "host",
        "second",
        "severity",
        "program",
        "message",
    )
    window = Window.partitionBy("host", "period").orderBy("second")

    def rolling_count_token(name: str) -> Column:
        """Encode the host's rolling total of column ``name`` as a log2-bucketed feature token."""
        return concat(
            lit(f"{name}="),
            floor(log2(1 + F.sum(name).over(window.rangeBetween(-horizon, 0)))),
        )

    counts_per_second = events.groupBy("host", "second").agg(
        count_if(severity == WARNING).alias("warnings"),
        count_if(severity < WARNING).alias("alerts"),
    )
    followed = zeroifnull(F.sum("alerts").over(window.rangeBetween(1, horizon))) > 0
    host_context = (
        assign_overlapping_periods(
            counts_per_second,
            "second",
            length=36 * horizon,
            before=horizon,
            after=horizon,
        )
        .withColumns(
            {
                "context": concat_ws(
                    " ", rolling_count_token("warnings"), rolling_count_token("alerts")
                ),
                "followed": followed,
            }
        )
        .filter("in_period AND warnings > 0")
    )
    warnings = join_skewed(
        events.filter(severity == WARNING), host_context, ["host", "second"]
    )
    warnings = materialize(
        warnings.select(
            *RECORD_KEY, "second", "followed", _feature_text(col("context"))
        )
    )

    classifier = _learn(
        warnings.filter(second + horizon < datetime_to_seconds(cutoff)),
        "followed",
        penalty=0.02,
    )
    holdout = _with_features(warnings.filter(second >= datetime_to_seconds(cutoff)))
    return classifier.with_chance(holdout, "risk").select(
        *RECORD_KEY, "followed", "risk"
    )
