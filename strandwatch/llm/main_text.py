"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009)."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from strandwatch.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    LINK_WORDS,
    MAIN,
    PLAIN,
    SPACE,
    WORDS,
    Token,
    iter_text_blocks,
    tokenize,
)
from strandwatch.llm.text_batches import as_bytes, map_texts

CONTENT, BESIDE_CONTENT, ANY_TAG = "content", "beside content", "#tag"
# Clip probabilities by this margin so no token is certain to be content or boilerplate, however many pages agree.
DOUBT = 0.002
UNSEEN_PENALTY = math.log(2)

Weights = dict[tuple[str, str], float]


def _marked_zone(tokens: list[Token]) -> str | None:
    """Return the zone that the page's semantic markup identifies as content, if any."""
    text_zones = {zone for zone, name, _ in tokens if name in (WORDS, LINK_WORDS)}
    return next((zone for zone in (ARTICLE, MAIN) if zone in text_zones), None)


def _token_features(
    tokens: list[Token], content_zone: str | None
) -> list[tuple[str, str]]:
    """Return each token's ``(context, name)`` feature.

    Being outside the content zone is only informative on pages that mark one.
    """
    contexts = dict.fromkeys(
        (PLAIN, MAIN, ARTICLE), BESIDE_CONTENT if content_zone else PLAIN
    ) | {content_zone: CONTENT}
    return [(contexts.get(zone, zone), name) for zone, name, _ in tokens]


def _token_sizes(tokens: list[Token]) -> list[int]:
    return [
        len(text.split()) if text or name == SPACE else 1 for _, name, text in tokens
    ]


def _labelled_region(
    tokens: list[Token], content_zone: str | None, main_text: str | None
) -> range:
    if main_text is None:
        positions = [
            i
            for i, (zone, name, _) in enumerate(tokens)
            if zone == content_zone and name in (WORDS, LINK_WORDS)
        ]
    else:
        label_lines = set(main_text.split("\n"))
        positions = [
            i
            for first, last, text in iter_text_blocks(tokens)
            if text in label_lines
            for i in (first, last)
        ]
    return range(positions[0], positions[-1] + 1) if positions else range(0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_counts = Counter()
    content_counts = Counter()
    for batch in batches:
        for page, main_text in zip(as_bytes(batch["html"]), batch["main_text"]):
            tokens = tokenize(page.as_py().decode(errors="replace"))
            content_zone = _marked_zone(tokens)
            region = _labelled_region(tokens, content_zone, main_text.as_py())
            sizes = _token_sizes(tokens)
            # Also count the page with its content zone ignored, to learn weights for pages without semantic markup.
            for zone in {content_zone, None} if region else ():
                for i, (feature, size) in enumerate(
                    zip(_token_features(tokens, zone), sizes)
                ):
                    total_counts[feature] += size
                    if i in region:
                        content_counts[feature] += size
    rows = [
        dict(place=context, name=name, seen=n, inside=content_counts[context, name])
        for (context, name), n in total_counts.items()
        if n
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def learn_token_weights(pages: DataFrame, label_col: str | None = None) -> Weights:
    """Learn token weights for `extract_main_text` from all labelled pages.

    ``label_col`` names the column holding a page's main text. Without a label, the page's ``article`` or ``main``
    element is used instead; pages with neither are skipped. If a fraction p of a feature's occurrences lie in the
    main text, a word scores -log(1 - p) and a tag log(p). There are a few hundred features regardless of corpus size.
    """
    labelled = pages.select(
        "html",
        (col(label_col) if label_col else lit(None)).cast("string").alias("main_text"),
    )
    counts = labelled.mapInArrow(
        _count_features, "place string, name string, seen bigint, inside bigint"
    )
    totals = defaultdict(Counter)
    for context, name, n_total, n_content in (
        counts.groupBy("place", "name").sum("seen", "inside").collect()
    ):
        for token_type in (name,) if name in (WORDS, LINK_WORDS) else (name, ANY_TAG):
            totals[context, token_type].update(seen=n_total, inside=n_content)

    def compute_weight(name: str, total: Counter) -> float:
        probability = min(
            max((total["inside"] + 1) / (total["seen"] + 2), DOUBT), 1 - DOUBT
        )
        return (
            -math.log(1 - probability)
            if name in (WORDS, LINK_WORDS)
            else math.log(probability)
        )

    return {
        (context, name): compute_weight(name, total)
        for (context, name), total in totals.items()
    }


def find_max_sum_region(scores: Iterable[float]) -> slice:
    """Return the contiguous slice with the largest positive sum (Kadane's algorithm). Ties go to the first."""
    best_sum = 0.0
    best_region = slice(0, 0)
    current_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_region = slice(start, i + 1)
    return best_region


def _unseen_weight(weights: Weights, context: str, name: str) -> float:
    """Return a fallback weight for a feature unseen in training, based on its context."""
    if name not in (WORDS, LINK_WORDS):
        return weights.get((context, ANY_TAG), -UNSEEN_PENALTY)
    if (
        context in (BESIDE_CONTENT, FURNITURE)
        or name == LINK_WORDS
        and context != CONTENT
    ):
        return -math.log(1 - DOUBT)
    return weights.get((context, WORDS), UNSEEN_PENALTY)


def _extract_page_text(page: str, weights: Weights) -> str:
    tokens = tokenize(page)
    feature_sizes = zip(
        _token_features(tokens, _marked_zone(tokens)), _token_sizes(tokens)
    )
    scores = (
        size * (weights.get(feature) or _unseen_weight(weights, *feature))
        for feature, size in feature_sizes
    )
    return "\n".join(
        text for _, _, text in iter_text_blocks(tokens[find_max_sum_region(scores)])
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, one block per line, in a single pass without a shuffle.

    Character references are decoded and whitespace is collapsed. Menus, ads, forms and comments inside
    the best-scoring region are excluded. The text is empty for null pages and pages without content.
    Rows are processed independently, and an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_page_text(page.decode(errors="replace"), weights)
                for page in batch.to_pylist()
            ]
        )

    return pages.withColumn("text", map_texts(extract_batch, "string", "html"))
