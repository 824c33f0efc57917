"""Compression-ratio quality filters: repetitive text compresses better than typical prose, and noise worse."""

from collections.abc import Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, octet_length, percentile

from strandwatch.llm.text_batches import (
    count_between,
    segment_positions,
    flatten_bytes,
    hash_words,
    in_repeated_window,
    is_space,
    map_texts,
    split_words,
    to_struct_array,
)


class CompressionBand(NamedTuple):
    """The accepted range of compression ratios (compressed / uncompressed size) for a text of ``n_bytes``."""

    n_bytes: int
    lowest: float
    highest: float


# Limits for alphabetic prose at zstandard level 3. Below 100 bytes, frame overhead outweighs the savings.
PROSE_BANDS = (
    CompressionBand(1, 0.55, 16.0),
    CompressionBand(64, 0.55, 1.30),
    CompressionBand(256, 0.45, 0.95),
    CompressionBand(1024, 0.38, 0.74),
    CompressionBand(4096, 0.32, 0.68),
    CompressionBand(16384, 0.28, 0.65),
    CompressionBand(65536, 0.24, 0.63),
    CompressionBand(1048576, 0.18, 0.62),
)
COMPRESSION_LEVEL = 3
SLICES_PER_BAND = 16
FULL_SLICE = 10
DEVIATIONS_PER_IQR = 1.35
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "ratio": "double",
    "repetitive_share": "double",
    "incompressible_share": "double",
    "rejected_as": "string",
}


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    is_space_or_continuation = is_space(words.data) | (words.data >> 6 == 0b10)
    is_repeated = in_repeated_window(hash_words(words), words.bounds, REPEAT_WINDOW)
    raw_texts = texts.to_pylist()
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(words.offsets)
        - count_between(is_space_or_continuation, words.offsets),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
            np.int64,
        ),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in raw_texts], np.int64
        ),
        "n_repeat_words": count_between(is_repeated, words.bounds),
    }


def _interpolate_band_limits(
    bands: Sequence[CompressionBand], lengths: np.ndarray
) -> np.ndarray:
    n_bytes, *limits = np.array(sorted(bands)).T
    return np.array(
        [np.interp(np.log(lengths), np.log(n_bytes), limit) for limit in limits]
    )


def _compression_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the compression ratio of each byte segment between consecutive offsets."""
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, write_content_size=False
    ).compress
    view = memoryview(data)
    return np.array(
        [
            len(compress(view[a:b])) / (b - a) if b > a else 1.0
            for a, b in pairwise(offsets.tolist())
        ]
    )


def _compare_to_bands(
    data: np.ndarray, offsets: np.ndarray, bands: Sequence[CompressionBand]
) -> tuple[np.ndarray, ...]:
    """Return the `_compression_ratios` and masks of the segments below and above the band for their length."""
    ratios, (lower, upper) = _compression_ratios(
        data, offsets
    ), _interpolate_band_limits(bands, np.maximum(np.diff(offsets), 1))
    return ratios, ratios < lower, ratios > upper


def fit_bands(documents: DataFrame, n_stddevs: float = 4.0) -> list[CompressionBand]:
    """Fit a band around the median compression ratio for each power-of-two length. Most documents must be prose.

    A band extends ``n_stddevs`` robust standard deviations to either side, and at least 10% of the median. Its
    upper limit is never below that of `PROSE_BANDS`, since names and numbers make valid text less compressible.
    Lengths with few documents are smoothed towards those defaults. Narrow length bins are weighted equally, so
    large near-duplicate clusters don't skew the fit. Null and empty texts are ignored.
    """
    ratio = map_texts(
        lambda texts: pa.array(_compression_ratios(*flatten_bytes(texts))), "double"
    )
    length_bin = F.round(SLICES_PER_BAND * log2(octet_length("text"))).alias("slice")
    # Rounding keeps the cardinality of the ratios low, so exact quartiles use bounded memory.
    ratios_df = documents.filter(col("text") != "").select(
        length_bin, F.round(ratio, 3).alias("ratio")
    )
    bin_stats = (
        ratios_df.groupBy("slice")
        .agg(count("*"), percentile("ratio", [0.25, 0.5, 0.75]))
        .collect()
    )

    fitted_bands = {
        exponent: CompressionBand(
            2**exponent, *_interpolate_band_limits(PROSE_BANDS, 2**exponent)
        )
        for exponent in range(32)
    }
    for exponent, band_bins in groupby(
        sorted(bin_stats), lambda row: round(row.slice / SLICES_PER_BAND)
    ):
        bin_ids, counts, quartiles = map(np.array, zip(*band_bins))
        n_bytes = round(2 ** (np.median(bin_ids) / SLICES_PER_BAND))
        centre = np.median(quartiles[:, 1])
        margin = max(
            n_stddevs
            * np.median(quartiles[:, 2] - quartiles[:, 0])
            / DEVIATIONS_PER_IQR,
            centre / 10,
        )
        weight = min(
            np.minimum(counts, FULL_SLICE).sum() / (FULL_SLICE * SLICES_PER_BAND / 2), 1
        )
        default_limits = _interpolate_band_limits(PROSE_BANDS, n_bytes)
        lower, upper = (
            weight * np.array([centre - margin, centre + margin])
            + (1 - weight) * default_limits
        )
        fitted_bands[exponent] = CompressionBand(
            n_bytes, lower, max(upper, default_limits[1])
        )
    return sorted(fitted_bands.values())


def _compute_metrics(
    texts: pa.Array,
    bands: Sequence[CompressionBand],
    chunk_bytes: int,
    max_odd_share: float,
) -> pa.Array:
    word_stats = _compute_word_stats(texts)
    too_short = word_stats["n_words"] < MIN_WORDS
    too_many_repeats = (
        100 * word_stats["n_repeat_words"] > MAX_REPEAT_PERCENT * word_stats["n_words"]
    )

    data, offsets = flatten_bytes(texts)
    ratio, too_low, too_high = _compare_to_bands(data, offsets, bands)
    n_chunks = -(-np.diff(offsets) // chunk_bytes)
    text_indices = np.repeat(np.arange(len(texts)), n_chunks)
    chunk_offsets = np.append(
        offsets[text_indices] + chunk_bytes * segment_positions(n_chunks), len(data)
    )
    low_fraction, high_fraction = (
        np.bincount(text_indices, np.diff(chunk_offsets) * is_outlier, len(texts))
        / np.maximum(np.diff(offsets), 1)
        for is_outlier in _compare_to_bands(data, chunk_offsets, bands)[1:]
    )

    rejection_masks = {
        "too_short": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": too_low,
        "incompressible": too_high,
        "repetitive_chunks": low_fraction > max_odd_share,
        "incompressible_chunks": high_fraction > max_odd_share,
    }
    rejection_reason = np.select(
        list(rejection_masks.values()), list(rejection_masks), ""
    )
    return to_struct_array(
        **word_stats,
        base_failed=too_short | too_many_repeats,
        kept=rejection_reason == "",
        ratio=ratio,
        repetitive_share=low_fraction,
        incompressible_share=high_fraction,
        rejected_as=pa.array(
            rejection_reason, pa.string(), mask=rejection_reason == ""
        ),
    )


def with_compression_metrics(
    documents: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    chunk_bytes: int = 1024,
    max_odd_share: float = 0.25,
) -> DataFrame:
    """Add the `METRIC_TYPES` columns in one pass without a shuffle, replacing any columns with the same names.

    ``base_failed`` flags texts with fewer than 10 words, or with over 20% of their words in repeated
    5-grams. Any other text is ``kept`` unless its zstandard ``ratio`` is outside the band for its length,
    or over ``max_odd_share`` of its bytes are in chunks outside their band on the same side. Per-chunk
    checks catch low-quality sections that the whole-text ratio hides. Limits are interpolated between bands.

    Null is treated as an empty text, which has ratio 1 and is too short. Each row is evaluated independently
    on its full text, so duplicate rows get the same result. Limits are inclusive.
    """
    batch_fn = partial(
        _compute_metrics,
        bands=bands,
        chunk_bytes=chunk_bytes,
        max_odd_share=max_odd_share,
    )
    metrics = map_texts(
        batch_fn,
        ", ".join(f"{name} {data_type}" for name, data_type in METRIC_TYPES.items()),
    )
    return documents.withColumns({name: metrics[name] for name in METRIC_TYPES})


def filter_prose(
    documents: DataFrame, bands: Sequence[CompressionBand] = PROSE_BANDS
) -> DataFrame:
    """Return the rows that `with_compression_metrics` marks as ``kept``, with their original columns unchanged."""
    metrics_df = with_compression_metrics(
        documents.selectExpr("text", "struct(*) AS row"), bands
    )
    return metrics_df.filter("kept").select("row.*")
