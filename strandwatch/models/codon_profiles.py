"""Clustering, PCA and organism classification of files by codon profile (relative frequencies of the 64 triplets)."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, sqrt, transform, zip_with

from strandwatch.functions.general import array_sum, dot
from strandwatch.models.training import Classifier, accuracy, training_set
from strandwatch.operators.sequences.usage import file_profiles
from strandwatch.sources.storage import materialize

# Smaller files have profiles that are mostly noise.
MIN_CODONS = 1000
HOLD_OUT_EVERY = 5


def _build_profile_features(lines: DataFrame, min_codons: int) -> DataFrame:
    profiles = materialize(file_profiles(lines).filter(col("n_codons") >= min_codons))
    return profiles.withColumn("features", array_to_vector("shares"))


def cluster_files(
    lines: DataFrame, k: int = 12, seed: int = 1, min_codons: int = MIN_CODONS
) -> DataFrame:
    """Return ``file_id, n_codons, cluster_no, distance``: each file's k-means cluster and distance to its centroid."""
    profiles = _build_profile_features(lines, min_codons)
    if n_files := profiles.count():
        with training_set(
            profiles.select("file_id", "features"), ["file_id"], n_files
        ) as examples:
            # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
            assigned = (
                KMeans(k=k, seed=seed, maxIter=300, tol=1e-4, solver="row")
                .fit(examples)
                .transform(profiles)
            )
    else:
        assigned = profiles.withColumn("prediction", lit(0))
    centroids = assigned.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    distance = sqrt(
        array_sum(zip_with("shares", "mean", lambda freq, mean: (freq - mean) ** 2))
    )
    # Safe to broadcast: there are at most k centroids.
    clustered = assigned.join(broadcast(centroids), "prediction").withColumn(
        "cluster_no", col("prediction") + 1
    )
    return clustered.select(
        "file_id", "n_codons", "cluster_no", distance.alias("distance")
    )


def project_principal_components(
    lines: DataFrame, n_components: int = 2, min_codons: int = MIN_CODONS
) -> DataFrame:
    """Project each file's centred profile onto the top principal components.

    Returns ``file_id, n_codons, axis_1, ...``. Each component is signed so its largest-magnitude weight is positive.
    """
    profiles = _build_profile_features(lines, min_codons)
    axes = [lit(0.0)] * n_components
    if profiles.count() > 1:
        mean = profiles.agg(Summarizer.mean(col("features"))).first()[0].toArray()
        for index, weights in enumerate(
            PCA(k=n_components, inputCol="features").fit(profiles).pc.toArray().T
        ):
            weights = weights * np.sign(
                weights[np.argmax(np.abs(weights) > np.abs(weights).max() - 1e-12)]
            )
            axes[index] = dot("shares", lit(weights)) - float(mean @ weights)
    return profiles.select(
        "file_id",
        "n_codons",
        *(axis.alias(f"axis_{n}") for n, axis in enumerate(axes, 1)),
    )


def classify_organisms(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``file_id, organism, held_out, predicted_organism`` for every file that has a profile.

    Every fifth file is held out of training, so that `organism_accuracy` is measured on unseen files.
    """
    profiles = materialize(file_profiles(lines)).join(
        files.select("file_id", "organism"), "file_id", "left"
    )
    profiles = profiles.select(
        "file_id",
        "organism",
        (col("file_id") % HOLD_OUT_EVERY == 0).alias("held_out"),
        # The square-root transform equalizes sampling variance across rare and common triplets.
        array_to_vector(transform("shares", lambda freq: sqrt(freq))).alias("features"),
    )
    examples = profiles.filter(~col("held_out") & col("organism").isNotNull())
    classifier = Classifier.fit(
        examples, "organism", ["file_id"], regParam=0.01, maxIter=40, tol=1e-4
    )
    return classifier.with_prediction(profiles, "predicted_organism").drop("features")


def organism_accuracy(predictions: DataFrame) -> DataFrame:
    holdout = predictions.filter(col("held_out") & col("organism").isNotNull())
    return accuracy(holdout, col("organism") == col("predicted_organism"))
