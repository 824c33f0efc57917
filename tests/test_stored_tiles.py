"""Tests that whole-record queries return the same results from stored tiles as from raw FASTA lines."""

import shutil

import pytest

from strandwatch.cli.main import main
from strandwatch.jobs.sequence_tables import store_tiles
from strandwatch.plans import inputs
from strandwatch.plans.catalog import discover_queries
from strandwatch.plans.cross_checks import cross_check_sql
from strandwatch.sources.tables import SCHEMAS
from tests.comparing import assert_matches_sql, assert_rows_equal

TILED_QUERIES = [
    "amino_acid_counts_across_lines",
    "sequence_gaps",
    "amino_acid_repeats",
    "stop_codon_track",
    "open_reading_frames",
    "best_reading_frame",
    "codon_pair_bias",
    "codon_adaptation_index",
    "translate_records",
    "peptide_search",
    "peptide_spectrum",
]


@pytest.fixture(scope="module")
def tiled_dir(spark, awkward_dir, tmp_path_factory) -> str:
    data_dir = str(
        shutil.copytree(awkward_dir, tmp_path_factory.mktemp("tiled") / "data")
    )
    store_tiles(spark, data_dir)
    return data_dir


@pytest.mark.parametrize("name", TILED_QUERIES)
def test_query_matches_sql_without_reading_fasta_lines(
    spark, tiled_dir, monkeypatch, name
):
    with monkeypatch.context() as patch:
        patch.delitem(SCHEMAS, "fasta_lines")
        result = discover_queries()[name](spark, tiled_dir)
    assert_matches_sql(result, cross_check_sql(name), tiled_dir)


def test_coding_region_segments_match_for_tiles_and_lines(
    spark, awkward_dir, tiled_dir
):
    query = discover_queries()["coding_region_segments"]
    assert_rows_equal(query(spark, tiled_dir), query(spark, awkward_dir))


def test_incomplete_tile_table_is_ignored(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    (data_dir / "fasta_tiles.parquet").mkdir()
    assert inputs.sequences(spark, str(data_dir)).columns == [
        "file_id",
        "line_no",
        "line",
    ]


def test_tiles_can_be_stored_at_import(spark, tmp_path):
    (tmp_path / "in.fa").write_text(">gene\nATGG\nCCTAA\n")
    assert (
        main(
            ["import-fasta", str(tmp_path / "in.fa"), str(tmp_path / "data"), "--tiles"]
        )
        == 0
    )
    assert_rows_equal(
        inputs.sequences(spark, str(tmp_path / "data")).select("tile_start", "bases"),
        [(0, "ATGGCCTAA")],
    )
