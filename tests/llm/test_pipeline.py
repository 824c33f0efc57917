"""End-to-end test of the corpus pipeline and empty-input tests for every corpus query."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from strandwatch.llm import queries
from strandwatch.llm.tables import SCHEMAS
from strandwatch.sources.storage import write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    generate_prose,
    split_words,
)

QUERIES = [
    queries.compression_quality,
    queries.source_mix,
    queries.fuzzy_line_dedup,
    queries.near_duplicate_documents,
    queries.packed_sequences,
    queries.near_duplicate_embeddings,
    queries.attention_quality,
    queries.page_main_text,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("no_corpus")
    for name, schema in SCHEMAS.items():
        frame(spark, [], schema).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_each_stage_produces_expected_output(spark, tmp_path):
    footer = generate_prose(60, 99, 99)
    clean_texts = {n: generate_prose(300, n) for n in range(20)}
    texts = {
        **clean_texts,
        20: f"{generate_prose(100, 20)}\n{footer}",
        21: f"{generate_prose(100, 21)}\n{apply_random_edits(footer, 1, 1)}",
        22: clean_texts[0],
        23: clean_texts[1].replace("\n", " "),
        **dict(enumerate(EDGE_CASE_TEXTS, 30)),
        None: generate_prose(80, 98),
    }
    rows = [
        (n, text, None, ("a", "b", None)[(n or 0) % 3], None)
        for n, text in [*texts.items(), (2, clean_texts[2])]
    ]
    docs = frame(spark, rows, SCHEMAS["documents"])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        conflicting_columns = {
            column: lit(0) for column in ("kept", "n_removed", "row", "size", "offset")
        }
        docs = write_table(
            stage(spark, docs.withColumns(conflicting_columns), ""),
            str(tmp_path / name),
        )
        stage_outputs[name] = docs.collect()
        assert name == "packing" or docs.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]

    def get_doc_ids(stage_name: str) -> set:
        return {row.doc_id for row in stage_outputs[stage_name]}

    def count_words(stage_name: str) -> int:
        return sum(len(split_words(row.text)) for row in stage_outputs[stage_name])

    assert get_doc_ids("quality_rules") == {*range(24), None} and get_doc_ids(
        "quality_rules"
    ) - get_doc_ids("line_dedup") == {22}
    expected = {
        **clean_texts,
        20: texts[20],
        21: generate_prose(100, 21),
        None: texts[None],
    }
    assert {
        row.doc_id: row.text for row in stage_outputs["near_dedup"]
    } == expected and len(stage_outputs["near_dedup"]) == 23
    assert count_words("source_mixing") == pytest.approx(
        1.5 * count_words("near_dedup"), abs=2
    )
    assert get_doc_ids("packing") == get_doc_ids("source_mixing")
