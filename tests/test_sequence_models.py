"""Test the sequence models against NumPy results, held-out labels and known genes in synthetic sequences."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from strandwatch.functions.genetic_code import TRIPLETS, opposite_codon
from strandwatch.models import coding_records, codon_profiles, gene_finder
from strandwatch.operators.sequences.codon_tables import standard_code_lines
from strandwatch.operators.sequences.tiles import Tiling
from strandwatch.plans import inputs
from strandwatch.plans.sequences import learning
from strandwatch.sources.tables import read_table
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.made_up_tables import (
    SENSE_CODONS,
    START_TIME,
    create_dataframe,
    number_lines,
    random_bases,
    random_gene,
    wrap_sequence,
)

SEQUENCE_LENGTHS_SQL = "-- with: record_sequences\nSELECT file_id, header_line_no, length(bases) FROM record_sequences"


def exact_profiles(data_dir: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return sorted ``(file_id, n_codons)`` pairs and relative codon frequencies for files with at least 1000 codons."""
    counts = defaultdict(lambda: np.zeros(len(TRIPLETS)))
    token_counts_sql = "-- with: split_reading_frames\nSELECT file_id, codon, count(*) FROM split_reading_frames GROUP BY ALL"
    for file_id, codon, n in fetch_sql_rows(token_counts_sql, data_dir):
        if codon in TRIPLETS:
            counts[file_id][TRIPLETS.index(codon)] = n
    files = sorted(
        (file_id, int(n.sum())) for file_id, n in counts.items() if n.sum() >= 1000
    )
    return files, np.array([counts[file_id] / total for file_id, total in files])


def test_clusters_converge_and_explain_most_variance(spark, medium_dir):
    files, frequencies = exact_profiles(medium_dir)
    result = sorted(learning.codon_usage_clusters(spark, medium_dir).collect())
    assert [row[:2] for row in result] == files
    cluster_ids, assignments = np.unique(
        [row.cluster_no for row in result], return_inverse=True
    )
    assert len(cluster_ids) >= 10 and set(cluster_ids) <= set(range(1, 13))

    centroids = np.array(
        [
            frequencies[assignments == index].mean(axis=0)
            for index in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(frequencies[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(files)), assignments]
    assert [row.distance for row in result] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.99
    assert (
        np.sum(assigned_distances**2)
        <= np.sum((frequencies - frequencies.mean(axis=0)) ** 2) / 2
    )
    assert_rows_equal(
        codon_profiles.cluster_files(
            inputs.fasta_lines(spark, medium_dir).repartition(5)
        ),
        result,
    )


def test_fewer_files_than_clusters_yields_singleton_clusters(spark, awkward_dir):
    result = learning.codon_usage_clusters(spark, awkward_dir).collect()
    assert len(result) == 4 and all(row.distance == pytest.approx(0) for row in result)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_pca_projections_match_numpy_svd(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files, frequencies = exact_profiles(data_dir)
    centred = frequencies - frequencies.mean(axis=0)
    components = [
        weights * np.sign(max(weights, key=abs))
        for weights in np.linalg.svd(centred).Vh[:2]
    ]
    expected = [
        (*file, *map(float, projection))
        for file, projection in zip(files, centred @ np.transpose(components))
    ]
    assert_rows_equal(learning.codon_usage_axes(spark, data_dir), expected)


def test_organism_classifier_is_accurate_without_label_leakage(spark, medium_dir):
    predictions_df = learning.organism_classifier(spark, medium_dir)
    metrics = codon_profiles.organism_accuracy(predictions_df).first()
    assert metrics.n_checked >= 30 and metrics.accuracy >= 0.8

    masked_organism = when(col("file_id") % 5 == 0, "Nobody").otherwise(col("organism"))
    files_df = inputs.fasta_files(spark, medium_dir).withColumn(
        "organism", masked_organism
    )
    masked_predictions_df = codon_profiles.classify_organisms(
        inputs.fasta_lines(spark, medium_dir), files_df
    )
    assert_rows_equal(
        masked_predictions_df.drop("organism"), predictions_df.drop("organism")
    )


@pytest.mark.parametrize("organism", [None, "Alpha"])
def test_organism_prediction_is_constant_with_at_most_one_training_class(
    spark, organism
):
    lines_df = create_dataframe(
        spark,
        "fasta_lines",
        [(1, 1, "ACGT"), (5, 1, "GGGG"), (6, 1, "acgtNN"), (6, 2, ">ACGT")],
    )
    files_df = create_dataframe(
        spark,
        "fasta_files",
        [(1, "a", organism, None, START_TIME), (5, "b", "Beta", None, START_TIME)],
    )
    predictions_df = codon_profiles.classify_organisms(lines_df, files_df)
    assert_rows_equal(
        predictions_df, [(1, organism, False, organism), (5, "Beta", True, organism)]
    )


def test_coding_record_classifier_is_accurate_without_label_leakage(spark, medium_dir):
    predictions_df = learning.coding_record_classifier(spark, medium_dir)
    labels_df = read_table(spark, medium_dir, "record_labels")
    metrics = coding_records.coding_accuracy(predictions_df, labels_df).first()
    assert metrics.n_checked >= 100 and metrics.accuracy >= 0.85

    flipped_labels_df = labels_df.withColumn(
        "is_coding", col("is_coding") != col("held_out")
    )
    assert_rows_equal(
        coding_records.classify_records(
            inputs.fasta_lines(spark, medium_dir), flipped_labels_df
        ),
        predictions_df,
    )


def test_every_record_is_scored_and_identical_sequences_have_equal_scores(
    spark, awkward_dir
):
    scores = {
        row[:2]: row.score
        for row in learning.coding_record_classifier(spark, awkward_dir).collect()
    }
    scores_by_sequence = defaultdict(set)
    for *record_key, bases in fetch_sql_rows(
        SEQUENCE_LENGTHS_SQL.replace("length(bases)", "bases"), awkward_dir
    ):
        scores_by_sequence[bases].add(scores.pop(tuple(record_key)))
    assert not scores and all(
        len(distinct_scores) == 1 and 0 <= min(distinct_scores) <= 1
        for distinct_scores in scores_by_sequence.values()
    )


def assert_segments_cover_sequences(segments: list, lengths: list[tuple]) -> None:
    end_pos_by_record = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment[:3]):
        assert (
            end_pos_by_record[segment[:2]] + 1 == segment.start_pos <= segment.end_pos
        )
        assert (
            segment.is_coding
            == (segment.strand in ("+", "-"))
            == (segment.frame in (1, 2, 3))
        )
        end_pos_by_record[segment[:2]] = segment.end_pos
    assert end_pos_by_record == {
        (file_id, header_line_no): n for file_id, header_line_no, n in lengths if n
    }


def test_segments_cover_every_record_exactly(spark, awkward_dir):
    assert_segments_cover_sequences(
        learning.coding_region_segments(spark, awkward_dir).collect(),
        fetch_sql_rows(SEQUENCE_LENGTHS_SQL, awkward_dir),
    )


def test_synthetic_genes_are_detected_with_correct_strand_and_frame(spark):
    rng = random.Random(5)
    rows = []
    expected_genes = set()
    lengths = []
    for file_id in (1, 2):
        codon_weights = [rng.random() ** 3 for _ in SENSE_CODONS]
        sequence = ""
        stops = []
        for _ in range(80):
            sequence += random_bases(rng, rng.randrange(100, 500))
            gene, strand = random_gene(
                rng, rng.randrange(60, 300), codon_weights
            ), rng.choice("+-")
            stops.append((strand, len(sequence) + (len(gene) if strand == "+" else 1)))
            sequence += gene if strand == "+" else opposite_codon(gene)
        for strand, stop in stops:
            expected_genes.add(
                (
                    file_id,
                    strand,
                    stop,
                    (stop if strand == "+" else len(sequence) - stop + 1) % 3 + 1,
                )
            )
        rows += number_lines(file_id, [">chromosome", *wrap_sequence(sequence)])
        lengths.append((file_id, 1, len(sequence)))

    files_df = create_dataframe(
        spark,
        "fasta_files",
        [(n, "genome.fa", f"Organism {n}", None, START_TIME) for n in (1, 2)],
    )
    lines_df = create_dataframe(spark, "fasta_lines", rows)
    segments = gene_finder.segment_records(
        lines_df, files_df, standard_code_lines(spark), tiling=Tiling(999, 50)
    ).collect()
    assert_segments_cover_sequences(segments, lengths)
    predicted_genes = {
        (
            gene.file_id,
            gene.strand,
            gene.end_pos if gene.strand == "+" else gene.start_pos,
            gene.frame,
        )
        for gene in segments
        if gene.is_coding
    }
    assert len(predicted_genes & expected_genes) >= 0.95 * max(
        len(expected_genes), len(predicted_genes)
    )


def test_nested_and_overlapping_genes_produce_disjoint_segments(spark):
    spans = [(101, 1000), (201, 380), (822, 1001)]
    schema = "file_id long, header_line_no long, strand string, start_pos long, end_pos long, score double"
    genes_df = spark.createDataFrame(
        [(1, 1, "+", *span, 9.0) for span in spans], schema
    )
    lengths_df = spark.createDataFrame(
        [(1, 1, 1200)], "file_id long, header_line_no long, n_bases long"
    )
    assert_segments_cover_sequences(
        gene_finder._build_segments(genes_df, lengths_df, block_size=500).collect(),
        [(1, 1, 1200)],
    )


def test_reassigned_stop_codon_does_not_truncate_gene(spark):
    gene = "ATG" + "GCTGAAAAA" * 50 + "TGA" + "GCTGAAAAA" * 50 + "TAA"
    sequence = random_bases(random.Random(1), 2997) + "TAA" + gene
    lines_df = create_dataframe(
        spark,
        "fasta_lines",
        [
            row
            for n in (1, 2)
            for row in number_lines(n, [">a", *wrap_sequence(sequence)])
        ],
    )
    files_df = create_dataframe(
        spark,
        "fasta_files",
        [
            (1, "a.fa", "A", "own.txt", START_TIME),
            (2, "b.fa", "B", "unknown.txt", START_TIME),
        ],
    )
    codon_table_df = create_dataframe(
        spark,
        "codon_table_lines",
        number_lines("own.txt", ["Stop\t*\tUAA, UAG", "Tryptophan\tW\tUGA"]),
    )
    genes_df = gene_finder.segment_records(lines_df, files_df, codon_table_df).filter(
        "is_coding AND start_pos = 3001"
    )
    assert_rows_equal(
        genes_df.select("file_id", "end_pos"), [(1, 3000 + len(gene)), (2, 3456)]
    )
