"""Amino-acid counts in the three reading frames of text lines, using only Spark's built-in functions.

Frame f skips f - 1 characters of a line and splits the rest into tokens: triplets and at most one shorter
trailing token. Frames restart on every line, so the input may be partitioned at any line boundary.

The lookup and count functions accept either one row per token, as returned by `split_reading_frames`, or
pre-aggregated tokens with a count column ``n``, as returned by the much faster `count_tokens`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    substring,
    when,
)

from strandwatch.functions.dna import (
    FRAME_COLUMNS,
    FRAMES,
    ascii_slice,
    frame_at,
    is_header,
    pieces,
)
from strandwatch.functions.general import floor_div, sum_if

# Lines are processed in chunks of this many characters: a multiple of 3 that fits a whole wrapped line.
PIECE_WIDTH = 120
# A five-character window contains one triplet from each frame.
WINDOW_SIZE = 5


def drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_header(col("line")))


def _explode_windows(
    lines: DataFrame, column: str, size: int, stride: int, prefixes: bool
) -> DataFrame:
    """Replace a text column with ``position, window``: sliding windows of up to ``size`` characters, ``stride`` apart.

    With ``prefixes``, positions start at -2, three before the text, and those windows are clipped to the text.
    """
    chunk, start = col("piece"), col("start")
    chunks = lines.select(
        "*", posexplode(pieces(col(column), PIECE_WIDTH, 2)).alias("piece_no", "piece")
    )
    chunks = chunks.withColumn("piece_size", length(chunk))
    first_start = lit(1)
    last_start = greatest(least("piece_size", lit(PIECE_WIDTH)), lit(1))
    is_ascii = col("piece_size") == octet_length(chunk)
    window = when(is_ascii, ascii_slice(chunk, start, size)).otherwise(
        substring(chunk, start, size)
    )
    if prefixes:
        first_start = when(col("piece_no") == 0, -2).otherwise(first_start)
        window = when(start < 1, left(chunk, start + size - 1)).otherwise(window)
    return chunks.withColumn(
        "start", explode(sequence(first_start, last_start, lit(stride)))
    ).select(
        *(name for name in lines.columns if name != column),
        (col("piece_no") * PIECE_WIDTH + start).alias("position"),
        window.alias("window"),
    )


def split_reading_frames(
    lines: DataFrame,
    column: str = "line",
    *,
    frames: Sequence[int] = FRAMES,
    prefixes: bool = False,
) -> DataFrame:
    """Replace the text column with ``frame, token_no, codon``: one row per token, numbered from 1.

    With ``prefixes``, the leading characters that a frame skips are included as token 0.
    """
    if not frames or not set(frames) <= set(FRAMES):
        raise ValueError(f"frames must be among {FRAMES}, not {tuple(frames)}")
    position = col("position")
    token_no = floor_div(position + 2, 3).cast("int")
    return (
        _explode_windows(lines, column, size=3, stride=1, prefixes=prefixes)
        .withColumns(
            {
                "frame": frame_at(position + 3),
                "token_no": token_no,
                "codon": col("window"),
            }
        )
        .filter(col("frame").isin(*frames) & (col("codon") != ""))
        .drop("position", "window")
    )


def count_tokens(
    lines: DataFrame,
    column: str = "line",
    *,
    by: Sequence[str] = (),
    prefixes: bool = False,
) -> DataFrame:
    """Count the tokens of `split_reading_frames` as ``*by, frame, codon, n``, without generating a row per token.

    The five-character windows at every third position are counted instead. This needs a third of the rows,
    and DNA windows have such low cardinality that tasks shuffle only a few thousand partial counts.
    The aggregated windows are then split into tokens. A token may appear in several rows, so sum ``n``
    for its total. With ``prefixes``, skipped characters are also counted and flagged by ``is_prefix``.
    """
    window = col("window")
    is_prefix = col("is_prefix")
    window_counts = (
        _explode_windows(
            lines.select(*by, column),
            column,
            size=WINDOW_SIZE,
            stride=3,
            prefixes=prefixes,
        )
        .withColumn("is_prefix", col("position") < 1 if prefixes else lit(False))
        .groupBy(*by, "window", "is_prefix")
        .agg(count("*").alias("n"))
    )
    frame = col("frame")
    codon = when(is_prefix, left(window, frame - 1)).otherwise(
        substring(window, frame, 3)
    )
    return (
        window_counts.withColumn("frame", explode(lit(list(FRAMES))))
        .select(
            *by,
            "frame",
            codon.alias("codon"),
            *(["is_prefix"] if prefixes else []),
            "n",
        )
        .filter(col("codon") != "")
    )


def count_triplets(
    lines: DataFrame, column: str = "line", *, by: Sequence[str] = ()
) -> DataFrame:
    """Return the output of `count_tokens`, filtered to complete triplets."""
    return count_tokens(lines, column, by=by).filter(length("codon") == 3)


def translate_codons(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``amino_acid`` to tokens that exactly match a dictionary codon, and drop unmatched tokens.

    Spark broadcasts the dictionary automatically because of its small size; no broadcast hint is used.
    """
    return tokens.join(dictionary.select("codon", "amino_acid"), "codon")


def match_codons(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left-join tokens to the dictionary, adding ``amino_acid`` (null if unmatched) and ``matched`` (1 or 0)."""
    joined = tokens.join(dictionary.select("codon", "amino_acid"), "codon", "left")
    return joined.withColumn("matched", col("amino_acid").isNotNull().cast("int"))


def _weight(tokens: DataFrame) -> Column:
    return col("n") if "n" in tokens.columns else lit(1)


def pivot_frames(weight: Column | str = "n") -> list[Column]:
    """Return aggregate expressions that sum ``weight`` by ``frame`` into ``rf1, rf2, rf3``."""
    return [
        sum_if(col("frame") == frame, weight).alias(name)
        for frame, name in zip(FRAMES, FRAME_COLUMNS)
    ]


def count_frames_wide(translated: DataFrame) -> DataFrame:
    """Return ``amino_acid, rf1, rf2, rf3``, with 0 for frames in which an amino acid does not occur."""
    return translated.groupBy("amino_acid").agg(*pivot_frames(_weight(translated)))


def count_per_frame(matched: DataFrame) -> DataFrame:
    """Return ``frame, amino_acid, n``. Each frame's unmatched tokens form one group with a null name and ``n`` of 0."""
    return matched.groupBy("frame", "amino_acid").agg(
        F.sum(col("matched") * _weight(matched)).alias("n")
    )


def drop_zero_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(col("n") != 0)


def wide_counts(
    lines: DataFrame, dictionary: DataFrame, *, prefixes: bool = False
) -> DataFrame:
    """Compute the wide report's counts in a single scan of all input lines."""
    return count_frames_wide(
        translate_codons(count_tokens(lines, prefixes=prefixes), dictionary)
    )


def frame_counts(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the per-frame reports' counts in a single scan of all input lines."""
    return drop_zero_counts(
        count_per_frame(match_codons(count_tokens(lines), dictionary))
    )
