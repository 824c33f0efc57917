"""Models trained on the sequences and applied to every file or record."""

import logging

from pyspark.sql import DataFrame, SparkSession

from strandwatch.models import coding_records, codon_profiles, gene_finder
from strandwatch.plans.inputs import code_lines, fasta_files, fasta_lines, sequences
from strandwatch.sources.storage import new_work_path, write_table
from strandwatch.sources.tables import read_table

log = logging.getLogger(__name__)


def _report_accuracy(accuracy: DataFrame, folder: str) -> None:
    """Write the held-out accuracy alongside the predictions and log it."""
    metrics = write_table(accuracy, f"{folder}/accuracy").first()
    log.info(
        "%s: %s of %s held-out cases predicted right",
        folder,
        metrics.n_right,
        metrics.n_checked,
    )


def codon_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster FASTA files by codon profile to identify those likely to share an origin."""
    return codon_profiles.cluster_files(fasta_lines(spark, data_dir))


def codon_usage_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project FASTA files onto the first two principal components of codon usage."""
    return codon_profiles.project_principal_components(fasta_lines(spark, data_dir))


def organism_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each file's organism from its codon usage and return it with the registered organism."""
    folder = new_work_path(spark, "organisms")
    predictions = codon_profiles.classify_organisms(
        fasta_lines(spark, data_dir), fasta_files(spark, data_dir)
    )
    predictions = write_table(predictions, f"{folder}/predictions")
    _report_accuracy(codon_profiles.organism_accuracy(predictions), folder)
    return predictions


def coding_record_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each record encodes a protein, using a model trained on curated labels."""
    folder = new_work_path(spark, "coding-records")
    labels = read_table(spark, data_dir, "record_labels")
    predictions = coding_records.classify_records(fasta_lines(spark, data_dir), labels)
    predictions = write_table(predictions, f"{folder}/predictions")
    _report_accuracy(coding_records.coding_accuracy(predictions, labels), folder)
    return predictions


def coding_region_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each record into non-coding regions and genes, with their strand and frame."""
    tables = (
        sequences(spark, data_dir),
        fasta_files(spark, data_dir),
        code_lines(spark, data_dir),
    )
    return gene_finder.segment_records(*tables)
