"""Tests that results are independent of partitioning. Tiny tiles and blocks force data across their boundaries."""

import pytest

from strandwatch.operators.logs import offsets, timelines
from strandwatch.operators.logs.alerts import filter_by_severity
from strandwatch.operators.logs.throttle import throttle
from strandwatch.operators.sequences import (
    count_variants,
    genes,
    landmarks,
    proteins,
    records,
    usage,
)
from strandwatch.operators.sequences.tiles import Tiling, tile_records, tile_table
from strandwatch.plans import inputs
from strandwatch.plans.cross_checks import cross_check_sql
from strandwatch.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    session_settings,
    fetch_sql_rows,
)
from tests.made_up_tables import STANDARD_CODE

TINY_TILING = Tiling(width=9, block_lines=3, heavy_line=60)


class InputTables:
    def __init__(self, spark, data_dir):
        self.lines = inputs.fasta_lines(spark, data_dir)
        self.files = inputs.fasta_files(spark, data_dir)
        self.dictionary = inputs.dictionary(spark, data_dir)
        self.probes = read_table(spark, data_dir, "peptide_probes")
        self.records = inputs.syslog_records(spark, data_dir)
        self.entries = inputs.entries(spark, data_dir)


FINE_GRAINED_QUERIES = {
    "fasta_record_index": lambda t: records.index_records(t.lines, block_lines=3),
    "fasta_validation": lambda t: records.validate_fasta(t.lines, block_lines=3),
    "amino_acid_counts_across_lines": lambda t: count_variants.count_across_lines(
        t.lines, STANDARD_CODE, TINY_TILING
    ),
    "sequence_gaps": lambda t: landmarks.sequence_gaps(t.lines, tiling=TINY_TILING),
    "amino_acid_repeats": lambda t: landmarks.amino_acid_repeats(
        t.lines, STANDARD_CODE, tiling=TINY_TILING
    ),
    "stop_codon_track": lambda t: landmarks.stop_codon_track(t.lines, block_lines=3),
    "open_reading_frames": lambda t: genes.open_reading_frames(
        t.lines, tiling=TINY_TILING
    ),
    "best_reading_frame": lambda t: genes.best_reading_frame(t.lines, TINY_TILING),
    "codon_pair_bias": lambda t: genes.codon_pair_bias(
        t.lines, t.dictionary, tiling=TINY_TILING
    ),
    "codon_adaptation_index": lambda t: genes.codon_adaptation_index(
        t.lines, t.files, STANDARD_CODE, tiling=TINY_TILING
    ),
    "translate_records": lambda t: proteins.translate_records(
        t.lines, STANDARD_CODE, tiling=TINY_TILING
    ),
    "peptide_search": lambda t: proteins.search_peptides(
        t.lines, STANDARD_CODE, t.probes, TINY_TILING
    ),
    "peptide_spectrum": lambda t: proteins.peptide_spectrum(
        t.lines, STANDARD_CODE, tiling=TINY_TILING
    ),
    "organism_codon_distances": lambda t: usage.organism_distances(
        t.lines, t.files, block_size=1
    ),
    "topic_offset_audit": lambda t: offsets.audit_offsets(t.records, block_size=128),
    "late_entry_profile": lambda t: offsets.late_entry_profile(t.entries, block_size=7),
    "alert_recovery_times": lambda t: timelines.recovery_times(
        t.entries, block_seconds=30
    ),
    "alert_context": lambda t: timelines.alert_context(t.entries, block_size=16),
    "stream_alert_throttle": lambda t: throttle(
        filter_by_severity(t.entries), "severity", pauses_per_block=2
    ),
}


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.mark.parametrize("name", FINE_GRAINED_QUERIES)
def test_fine_grained_partitioning_without_auto_broadcast_matches_sql(
    spark, tables, awkward_dir, name
):
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "101",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert_matches_sql(
            FINE_GRAINED_QUERIES[name](tables), cross_check_sql(name), awkward_dir
        )


def expected_tiles(data_dir: str, width: int, overlap: int) -> list[tuple]:
    sequences_sql = "-- with: record_sequences\nSELECT file_id, header_line_no, bases FROM record_sequences"
    return [
        (file_id, header_line_no, start, bases[start : start + width + overlap])
        for file_id, header_line_no, bases in fetch_sql_rows(sequences_sql, data_dir)
        for start in range(0, len(bases), width)
    ]


@pytest.mark.parametrize(
    ("width", "overlap", "block_lines", "heavy_line"),
    [
        (3, 11, 1, 10**6),
        (50, 0, 4, 0),
        (999, 5, 2**20, 10**6),
        (70, 2, 11, 20),
        (70, 2, 2**20, 60),
    ],
)
def test_tiles_match_sequence_slices(
    tables, awkward_dir, width, overlap, block_lines, heavy_line
):
    expected = expected_tiles(awkward_dir, width, overlap)
    assert_rows_equal(
        tile_records(tables.lines, width, overlap, block_lines, heavy_line), expected
    )


@pytest.fixture(scope="module")
def stored_tiles(spark, tables, tmp_path_factory):
    tiles_dir = str(tmp_path_factory.mktemp("tiles") / "table")
    tile_table(tables.lines, Tiling(width=90), overlap=10).write.parquet(tiles_dir)
    return spark.read.parquet(tiles_dir)


@pytest.mark.parametrize(
    ("width", "overlap", "n_shuffles"),
    [(90, 10, 0), (90, 0, 0), (5, 7, 0), (90, 11, 1), (70, 2, 1), (180, 2, 1)],
)
def test_retiling_stored_tiles_uses_at_most_one_shuffle(
    stored_tiles, awkward_dir, width, overlap, n_shuffles
):
    tiles_df = tile_records(stored_tiles, width, overlap)
    assert physical_plan(tiles_df).count("Exchange") == n_shuffles
    assert_rows_equal(tiles_df, expected_tiles(awkward_dir, width, overlap))


def test_rejects_tiles_with_unknown_layout(tables):
    with pytest.raises(ValueError, match="tile_table"):
        tile_records(tile_records(tables.lines, 90, 10), 90, 2)
