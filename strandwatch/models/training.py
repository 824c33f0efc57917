"""Shared MLlib utilities: reproducible training sets and a classifier that handles empty or single-class data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_divide,
)

from strandwatch.operators.scaling import cached, join_skewed
from strandwatch.sources.storage import materialize

ROWS_PER_TASK = 20_000


@contextmanager
def training_set(
    rows: DataFrame, key: Sequence[str], n_rows: int
) -> Iterator[DataFrame]:
    """Cache rows with deterministic partitioning and ordering so that training is reproducible."""
    with cached(
        rows.repartition(n_rows // ROWS_PER_TASK + 1, *key).sortWithinPartitions(*key)
    ) as train_df:
        yield train_df


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over ``features``. Predicts a constant if there are fewer than two classes.

    ``classes`` is a materialized lookup table that maps each class ``value`` to its numeric ``label``.
    """

    classes: DataFrame
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, examples: DataFrame, target_col: str, key: Sequence[str], **model_params
    ) -> "Classifier":
        """Fit ``target_col`` on examples uniquely identified by ``key``, passing ``model_params`` to MLlib."""
        examples = materialize(examples)
        class_counts = examples.groupBy(col(target_col).alias("value")).count()
        classes = materialize(
            class_counts.withColumn(
                "label", row_number().over(Window.orderBy("value")) - 1
            )
        )
        n_classes, n_examples = classes.agg(count("*"), F.sum("count")).first()
        classes, model = classes.drop("count"), None
        if n_classes > 1:
            labelled = join_skewed(
                examples, classes.toDF(target_col, "label"), [target_col]
            )
            with training_set(labelled, key, n_examples) as train_df:
                model = LogisticRegression(**model_params).fit(train_df)
        return cls(classes, model)

    def _only_class(self) -> Column:
        return self.classes.select("value").scalar()

    def with_prediction(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the predicted class as column ``name``, or null if the training set was empty."""
        if self.model is None:
            return rows.withColumn(name, self._only_class())
        predicted = self.model.transform(rows).select(
            *rows.columns, col("prediction").cast("int")
        )
        return join_skewed(
            predicted, self.classes.toDF(name, "prediction"), ["prediction"]
        ).select(*rows.columns, name)

    def with_chance(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the probability that a boolean target is true, or 0.5 if the training set was empty."""
        if self.model is None:
            return rows.withColumn(
                name, coalesce(self._only_class().cast("double"), lit(0.5))
            )
        return self.model.transform(rows).select(
            *rows.columns, vector_to_array("probability")[1].alias(name)
        )


def accuracy(rows: DataFrame, is_correct: Column) -> DataFrame:
    """Return a single row with ``n_checked, n_right, accuracy``."""
    n_correct = count_if(is_correct)
    return rows.agg(
        count("*").alias("n_checked"),
        n_correct.alias("n_right"),
        try_divide(n_correct, count("*")).alias("accuracy"),
    )
