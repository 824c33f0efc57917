"""Turn raw documents into packed training sequences in five stages, materializing each before the next.

Every stage takes a session, the remaining documents and the data directory. All but the last return
documents. Null and duplicate handling is documented on the operator that each stage calls.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from strandwatch.llm.compression_bands import fit_bands, filter_prose
from strandwatch.llm.line_dedup import remove_similar_lines
from strandwatch.llm.near_dedup import drop_near_duplicates
from strandwatch.llm.packing import pack_documents, build_piece_manifest
from strandwatch.llm.queries import build_training_mix
from strandwatch.llm.source_mixing import build_mixed_documents
from strandwatch.llm.steps import scratch_tables, materialize
from strandwatch.llm.tables import read_corpus_table
from strandwatch.operators.scaling import repartition_if_needed


def _select_document_columns(df: DataFrame) -> DataFrame:
    """Select the ``documents`` columns, recomputing ``n_chars`` from the current text."""
    return df.select(
        "doc_id", "text", "lang", "source", length("text").cast("long").alias("n_chars")
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too random to be prose."""
    docs = repartition_if_needed(docs)
    return filter_prose(docs, fit_bands(docs)).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents whose lines were all removed."""
    cleaned = remove_similar_lines(docs)
    return _select_document_columns(
        cleaned.filter((col("n_removed") == 0) | (col("n_removed") < col("n_lines")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group."""
    return _select_document_columns(drop_near_duplicates(repartition_if_needed(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target share of words."""
    return _select_document_columns(
        build_mixed_documents(docs, build_training_mix(repartition_if_needed(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, and return a manifest of the pieces in each sequence."""
    return build_piece_manifest(pack_documents(repartition_if_needed(docs)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as save_intermediate:
        for _, stage in preprocessing_stages:
            docs = save_intermediate(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the pieces of the packed sequences"
    )
    args = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, args.data_dir).write.parquet(args.output)
