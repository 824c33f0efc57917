"""A document quality classifier that uses attention pooling over all passages."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from strandwatch.llm.gated_attention import Network, forward, train
from strandwatch.llm.text_batches import (
    as_bytes,
    segment_positions,
    flatten_bytes,
    hash_words,
    in_repeated_window,
    map_texts,
    split_words,
    to_struct_array,
)

PASSAGE_WORDS = 64
# Character classes whose frequencies are used as passage features. An extra class covers all other bytes.
CHARACTER_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(
        b" ",
        b"\n",
        b".",
        b",;:",
        b"!?",
        b"'\"()",
        b"#*$%&",
        b"|",
        b"<>{}[]=\\",
        b"-_/@+",
    ),
)
LONG_WORD = 12
WORD_BUCKETS = 32
REPEAT_WINDOWS = (1, 2, 5)
N_FEATURES = (
    len(CHARACTER_KINDS) + 1 + LONG_WORD + WORD_BUCKETS + len(REPEAT_WINDOWS) + 1
)


def _normalized_histograms(
    passage_ids: np.ndarray, bin_ids: np.ndarray, n_passages: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins
    ).reshape(n_passages, n_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Texts are split evenly into passages, and an empty text counts as one passage. Features are the square roots
    of the relative frequencies of character classes, word lengths, word hash buckets and repeated words, and of
    the relative passage length.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    counts = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    positions = segment_positions(counts)
    n_passages = counts.sum()
    bounds = np.append(
        words.bounds[text_ids] + positions * n_words[text_ids] // counts[text_ids],
        len(words.starts),
    )
    starts = np.where(
        positions == 0, words.offsets[text_ids], np.append(words.starts, 0)[bounds[:-1]]
    )
    word_passage = np.repeat(np.arange(n_passages), np.diff(bounds))
    byte_passage = np.repeat(
        np.arange(n_passages), np.diff(starts, append=len(words.data))
    )

    char_classes = np.full(256, len(CHARACTER_KINDS), np.uint8)
    for class_id, chars in enumerate(CHARACTER_KINDS):
        char_classes[list(chars)] = class_id
    hashes = hash_words(words)
    # Unigrams and bigrams repeat in any long text, so only longer n-grams are matched across passages.
    repeats = (
        in_repeated_window(hashes, bounds if width <= 2 else words.bounds, width)
        for width in REPEAT_WINDOWS
    )
    features = [
        _normalized_histograms(
            byte_passage, char_classes[words.data], n_passages, len(CHARACTER_KINDS) + 1
        ),
        _normalized_histograms(
            word_passage,
            np.minimum(words.ends - words.starts, LONG_WORD) - 1,
            n_passages,
            LONG_WORD,
        ),
        _normalized_histograms(
            word_passage,
            (hashes % WORD_BUCKETS).view(np.int64),
            n_passages,
            WORD_BUCKETS,
        ),
        *(
            _normalized_histograms(word_passage, is_repeated, n_passages, 2)[:, 1:]
            for is_repeated in repeats
        ),
        np.diff(bounds)[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), counts


def _packed_features(texts: pa.Array) -> pa.Array:
    features, passage_counts = passage_features(texts)
    return pa.array(
        [
            features[start:end].tobytes()
            for start, end in pairwise([0, *np.cumsum(passage_counts)])
        ]
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 200_000,
    steps: int = 500,
    seed: int = 0,
) -> Network:
    """Train the classifier on documents that have a ``doc_id, label`` row with a label of 0 or 1.

    Training uses a hash-based sample of at most ``max_documents`` whole documents and ``max_passages``
    passages in total. Rows are deduplicated by ID, using the mean label and the lexicographically smallest
    text. If there are no labels, the model scores every text 0.5.
    """
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    order = xxhash64(lit(seed), "doc_id"), "doc_id"
    sampled = (
        mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(*order)
        .limit(max_documents)
    )
    dataset = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id", "label", map_texts(_packed_features, "binary").alias("features")
        )
        .withColumn("n_passages", (length("features") / (4 * N_FEATURES)).cast("long"))
        .filter(col("n_passages") <= max_passages)
        .withColumn("so_far", F.sum("n_passages").over(Window.orderBy(*order)))
        .filter(col("so_far") <= max_passages)
        .toArrow()
    )
    features = (
        flatten_bytes(as_bytes(dataset["features"].combine_chunks()))[0]
        .view(np.float32)
        .reshape(-1, N_FEATURES)
    )
    mean = features.mean(axis=0) if len(features) else np.zeros(N_FEATURES)
    network = train(
        features - mean,
        dataset["n_passages"].to_numpy(),
        dataset["label"].to_numpy(),
        steps,
        seed,
    )
    return network._replace(encoder_bias=network.encoder_bias - mean @ network.encoder)


def score_quality(documents: DataFrame, model: Network) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``attention`` (per-passage weights) without a shuffle.

    Scores depend only on the full text, with null treated as empty. Existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, passage_counts = passage_features(texts)
        result = forward(model, features, passage_counts)
        attention = pa.ListArray.from_arrays(
            [0, *np.cumsum(passage_counts)], result.weights
        )
        return to_struct_array(score=result.scores, attention=attention)

    prediction = map_texts(score_batch, "score double, attention array<double>")
    return documents.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )
