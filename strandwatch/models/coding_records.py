"""Classify records as protein-coding or non-coding, using curated labels for training.

The features capture two organism-independent signals of a gene: a long open reading frame (ORF) and triplet
usage that differs between the three frames. Both are computed on tiles, so records can be of any length.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    col,
    floor,
    log1p,
    size,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from strandwatch.functions.dna import FRAME_COLUMNS, FRAMES, is_header
from strandwatch.functions.general import array_sum
from strandwatch.functions.genetic_code import STOP_CODONS, TRIPLETS
from strandwatch.models.training import Classifier, accuracy
from strandwatch.operators.sequences.genes import (
    REVERSE_STRAND_STOPS,
    find_orfs,
    build_triplet_coder,
)
from strandwatch.operators.sequences.records import RECORD_KEY
from strandwatch.operators.sequences.runs import RUN_OVERLAP
from strandwatch.operators.sequences.tallies import count_partial_vectors
from strandwatch.operators.sequences.tiles import Tiling
from strandwatch.sources.storage import materialize

# Shorter ORFs occur in nearly every sequence, so they carry no signal.
MIN_ORF_CODONS = 40


def _frame_chi_square(triplet: Column) -> Column:
    """Compute a triplet's chi-square against a uniform distribution over the three frames; 2 is expected by chance."""
    sum_of_squares = sum(triplet[name] * triplet[name] for name in FRAME_COLUMNS)
    return (
        zeroifnull(try_divide(3 * sum_of_squares, triplet["counts"]))
        - triplet["counts"]
    )


def record_features(lines: DataFrame, tiling: Tiling = Tiling()) -> DataFrame:
    """Return ``*RECORD_KEY, features`` for every record. Empty records get an all-zero feature vector."""
    tiles = tiling.tiles(lines, RUN_OVERLAP)
    coder = build_triplet_coder(lenient=True)
    max_orf_lengths = array(
        *(F.max(when(col("strand") == strand, col("n_codons"))) for strand in "+-")
    )
    orfs = find_orfs(tiles, tiling.width, min_codons=MIN_ORF_CODONS, lenient=True)
    longest_orfs = orfs.groupBy(*RECORD_KEY).agg(max_orf_lengths.alias("open"))

    frames_by_col = dict(zip(FRAME_COLUMNS, ([frame] for frame in FRAMES)))
    counts = count_partial_vectors(
        tiles,
        [*RECORD_KEY, "tile_start"],
        coder,
        tiling.width,
        counts=FRAMES,
        **frames_by_col
    )
    # Integer sums are order-independent, so flooring gives identical sequences exactly the same features.
    chi_square = floor(
        array_sum(transform(arrays_zip("counts", *FRAME_COLUMNS), _frame_chi_square))
    )
    n_stops = sum(
        col("counts")[TRIPLETS.index(stop)]
        for stop in STOP_CODONS + REVERSE_STRAND_STOPS
    )
    composition = counts.groupBy(*RECORD_KEY).agg(
        F.sum(array_sum("counts")).alias("n_triplets"),
        F.sum(n_stops).alias("n_stops"),
        try_divide(F.sum(chi_square), F.sum(size(array_remove("counts", 0)))).alias(
            "unevenness"
        ),
    )
    # A long ORF is stronger evidence when the base composition makes stop codons frequent.
    stop_rate = (col("n_stops") + 1) / (2 * col("n_triplets") + 20)
    features = [log1p("n_triplets"), log1p("unevenness")]
    for n_codons in (col("open")[0], col("open")[1]):
        features += [
            log1p(n_codons),
            log1p(n_codons * stop_rate),
            3 * n_codons / (col("n_triplets") + 2),
        ]
    return (
        lines.filter(is_header(col("line")))
        .select("file_id", col("line_no").alias("header_line_no"))
        .join(longest_orfs, list(RECORD_KEY), "left")
        .join(composition, list(RECORD_KEY), "left")
        .select(
            *RECORD_KEY,
            array_to_vector(array(*map(zeroifnull, features))).alias("features")
        )
    )


def classify_records(
    lines: DataFrame, labels: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return ``*RECORD_KEY, score, predicted_coding`` for every record.

    Records with any held-out label are excluded from training.
    """
    records = materialize(record_features(lines, tiling))
    train_labels = (
        labels.dropna(subset="is_coding")
        .distinct()
        .join(labels.filter("held_out"), list(RECORD_KEY), "left_anti")
    )
    examples = train_labels.join(records, list(RECORD_KEY))
    classifier = Classifier.fit(
        examples,
        "is_coding",
        [*RECORD_KEY, "is_coding"],
        regParam=0.01,
        maxIter=30,
        tol=1e-4,
    )
    scored = classifier.with_chance(records, "score")
    return scored.select(
        *RECORD_KEY, "score", (col("score") >= 0.5).alias("predicted_coding")
    )


def coding_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    holdout = (
        labels.filter("held_out")
        .dropna(subset="is_coding")
        .distinct()
        .join(predictions, list(RECORD_KEY))
    )
    return accuracy(holdout, col("is_coding") == col("predicted_coding"))
