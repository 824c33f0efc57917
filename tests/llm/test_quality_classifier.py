import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from strandwatch.llm.gated_attention import Network, forward, gradient, init_network
from strandwatch.llm.quality_classifier import fit_quality_model, score_quality
from strandwatch.llm.queries import attention_quality
from strandwatch.llm.tables import read_corpus_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_prose


def make_text_with_spam(n_before: int, n_after: int, seed: int) -> str:
    """Generate synthetic prose containing one all-caps spam passage."""
    return " ".join(
        [
            generate_prose(n_before, seed),
            generate_prose(64, -seed).upper().replace(" ", "!! "),
            generate_prose(n_after, seed + 1),
        ]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(rng.normal(scale=0.5, size=weights.shape) for weights in init_network(3, rng))
    )
    instances = rng.normal(size=(8, 3))
    bag_sizes = np.array([1, 4, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = forward(
            network._replace(**{name: getattr(network, name) + delta}),
            instances,
            bag_sizes,
        ).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, grad in gradient(network, instances, bag_sizes, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4)


def test_attention_learns_to_locate_single_spam_passage(spark):
    rows = [
        (
            n,
            (
                generate_prose(640, n)
                if n % 2
                else make_text_with_spam(64 * (n % 9), 64 * (9 - n % 9), n)
            ),
        )
        for n in range(120)
    ]
    labels = frame(
        spark,
        [*((n, n % 2) for n in range(125)), (1, 1), (2, None), (None, 0)],
        "doc_id bigint, label int",
    )
    model = fit_quality_model(
        frame(spark, [*rows, rows[0], (120, None)]), labels, max_documents=100
    )

    unseen_texts = [
        generate_prose(6400, 500),
        make_text_with_spam(6336, 0, 501),
        *EDGE_CASE_TEXTS,
    ]
    documents = frame(spark, list(enumerate(unseen_texts))).withColumn(
        "score", lit("clash")
    )
    clean_row, spam_row, *edge_case_rows = (
        score_quality(documents, model).orderBy("doc_id").collect()
    )
    assert clean_row.score > 0.9 and spam_row.score < 0.3
    assert np.argmax(spam_row.attention) == 99 and sum(
        spam_row.attention
    ) == pytest.approx(1)
    assert all(0 <= row.score <= 1 for row in edge_case_rows) and edge_case_rows[
        0
    ].score == pytest.approx(edge_case_rows[1].score)


def test_score_defaults_to_one_half_without_labels(spark):
    documents = frame(spark, [(1, "a text")])
    model = fit_quality_model(documents, frame(spark, [], "doc_id bigint, label int"))
    assert_rows_equal(score_quality(documents, model).select("score"), [(0.5,)])


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = attention_quality(spark, medium_dir)
    labels = read_corpus_table(spark, medium_dir, "labels")
    rows = scores.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for quality, min_recall in ((1, 0.97), (0, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= min_recall
        )

    flipped_labels = [(row.doc_id, row.quality ^ row.held_out) for row in rows]
    frame(spark, flipped_labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents = read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "text"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(attention_quality(spark, str(tmp_path)), scores)
