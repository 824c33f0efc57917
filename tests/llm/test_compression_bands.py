import base64
import random
from collections import Counter

from pyspark.sql.functions import lit

from strandwatch.llm.compression_bands import (
    fit_bands,
    with_compression_metrics,
    filter_prose,
)
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    generate_prose,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_brute_force(spark):
    at_threshold = "a b c d e " + generate_prose(40, 1, 99) + " a b c d e"
    repeated_symbols = "#a <b>\n \n#a <b>\n \n#a <b> \n"
    texts = [
        *EDGE_CASE_TEXTS,
        at_threshold,
        at_threshold,
        "a b c",
        "d e",
        repeated_symbols,
        generate_prose(250_000, 2),
    ]
    metrics = with_compression_metrics(frame(spark, list(enumerate(texts))).coalesce(1))
    counts = metrics.select("doc_id", *BASE_COLUMNS)
    assert_rows_equal(
        counts, [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    )
    assert reference_counts(at_threshold)[-2:] == (10, False)
    assert (
        "Exchange" not in physical_plan(counts)
        and physical_plan(counts).count("ArrowEvalPython") == 1
    )


def test_bands_reject_junk_missed_by_word_counts_and_keep_prose_of_any_length(spark):
    # Synthetic junk: random Base64, and a log whose lines differ only in a counter.
    noise = " ".join(
        base64.b64encode(random.Random(n).randbytes(45)).decode() for n in range(120)
    )
    log = "\n".join(
        f"connection_refused_by_upstream retrying_with_backoff {n}" for n in range(130)
    )
    cases = [
        *(
            (generate_prose(n_words, n_words), None)
            for n_words in (10, 30, 200, 3000, 60_000)
        ),
        (None, "too_short"),
        ("again and " * 30, "repeated_words"),
        (log, "repetitive"),
        (noise, "incompressible"),
        (f"{generate_prose(3000, 1)}\n{log}", "repetitive_chunks"),
        (f"{generate_prose(3000, 1)}\n{noise}", "incompressible_chunks"),
    ]
    metrics = with_compression_metrics(
        frame(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    expected = [
        (doc_id, reason is None, reason) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_rows_equal(metrics.select("doc_id", "kept", "rejected_as"), expected)


def test_fitted_bands_are_tighter_and_robust_to_many_near_duplicates(spark):
    clean = [generate_prose(100 + 2 * n, n) for n in range(600)]
    # Synthetic junk: the same symbols after every word.
    near_duplicates = [
        apply_random_edits(generate_prose(350, -1).replace(" ", "## "), 2, n)
        for n in range(300)
    ]
    documents = frame(spark, list(enumerate([*clean, *near_duplicates, None, ""])))
    assert filter_prose(documents).count() == 900
    assert_rows_equal(
        filter_prose(documents, fit_bands(documents)), list(enumerate(clean))
    )


def test_filter_prose_preserves_input_columns_with_conflicting_names(spark):
    valid_row = (None, generate_prose(50, 1))
    documents = frame(spark, [valid_row, valid_row, (2, None)]).withColumns(
        {"kept": lit("no"), "row": lit(7)}
    )
    assert_rows_equal(filter_prose(documents), [(*valid_row, "no", 7)] * 2)
