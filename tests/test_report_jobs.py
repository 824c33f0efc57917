"""End-to-end tests for the counting jobs and FASTA ingestion."""

import gzip
import random
from pathlib import Path

import pytest

from strandwatch.jobs.amino_acid_reports import (
    amino_acid_frames_job,
    amino_acid_report_job,
)
from strandwatch.operators.sequences.codon_tables import resolve_codon_table
from strandwatch.sources.text_files import (
    read_codon_table,
    read_fasta_files,
    read_sequence_lines,
)
from tests.comparing import assert_rows_equal, session_settings, read_text_output
from tests.made_up_tables import codon_table_lines, random_bases


def write(path: Path, lines: list[str], line_ending: str = "\n") -> str:
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


@pytest.fixture
def code_file(tmp_path) -> str:
    return write(tmp_path / "code.txt", codon_table_lines(stray_tab=True))


@pytest.mark.parametrize(
    ("lines", "corrected", "compatible"),
    [
        (
            ["ATGNNNTAA", "atg", "A", ""],
            "Methionine\t1\t0\t0\nStop codons\t1\t0\t0\n",
            "same",
        ),
        (
            ["CCAT", "GCC"],
            "Alanine \t1\t0\t0\nHistidine\t0\t1\t0\nProline \t1\t0\t0\n",
            "same",
        ),
        (["GTTG"], "Leucine \t0\t1\t0\nValine  \t1\t0\t0\n", "Leucine \t0\t1\t0\n"),
        (
            ["AAAV", "VAA"],
            "Lysine  \t1\t0\t0\n",
            "Lysine  \t1\t0\t0\nValine  \t1\t1\t0\n",
        ),
        ([">CAT"], "", "Histidine\t0\t1\t0\n"),
    ],
    ids=["misses", "line-break", "stray-tab", "tail-and-prefix", "header"],
)
def test_wide_report_matches_expected_bytes(
    spark, tmp_path, code_file, lines, corrected, compatible
):
    fasta_path = write(tmp_path / "in.fa", lines)
    amino_acid_report_job(
        spark, fasta_path, str(tmp_path / "corrected"), code_file, compat=False
    )
    amino_acid_report_job(spark, fasta_path, str(tmp_path / "compatible"), code_file)
    assert read_text_output(tmp_path / "corrected") == corrected
    assert read_text_output(tmp_path / "compatible") == (
        corrected if compatible == "same" else compatible
    )
    assert len(list((tmp_path / "compatible").glob("part-*"))) == 1


def test_frames_job_counts_trailing_tokens_skips_prefixes_and_writes_empty_frames(
    spark, tmp_path, code_file
):
    fasta_path = write(tmp_path / "in.fa", ["AAAV", "VAA", ">CAT", "AAA"], "\r\n")
    amino_acid_frames_job(spark, fasta_path, str(tmp_path / "out"), code_file)
    assert sorted(read_text_output(tmp_path / "out_RF1").split()) == [
        "(Lysine,2)",
        "(Valine,1)",
    ]
    assert read_text_output(tmp_path / "out_RF2") == "(Histidine,1)\n"
    assert (tmp_path / "out_RF3" / "_SUCCESS").exists() and read_text_output(
        tmp_path / "out_RF3"
    ) == ""


def test_jobs_fail_without_writing_when_output_directory_exists(
    spark, tmp_path, code_file
):
    fasta_path = write(tmp_path / "in.fa", ["ATG"])
    (tmp_path / "out_RF3").mkdir()
    with pytest.raises(FileExistsError):
        amino_acid_frames_job(spark, fasta_path, str(tmp_path / "out"), code_file)
    with pytest.raises(FileExistsError):
        amino_acid_report_job(spark, fasta_path, str(tmp_path / "out_RF3"), code_file)
    assert not (tmp_path / "out_RF1").exists() and not any(
        (tmp_path / "out_RF3").iterdir()
    )


def test_extra_tab_drops_codons_only_in_compat_mode(spark, code_file):
    assert read_codon_table(spark, code_file).count() == 64
    compat_df = read_codon_table(spark, code_file, compat=True)
    assert compat_df.count() == 61
    assert_rows_equal(
        compat_df.filter("amino_acid = 'Valine'").select("codon"), [("V",)]
    )


@pytest.mark.parametrize("compat", [False, True])
def test_codon_table_keeps_last_duplicate_skips_blank_lines_and_rejects_missing_fields(
    spark, tmp_path, compat
):
    lines = ["Methionine\tM\tATG", "", " \t", "Start \tM\t ATG ,GTG,"]
    resolved_df = resolve_codon_table(
        read_codon_table(spark, write(tmp_path / "a.txt", lines, "\r\n"), compat=compat)
    )
    assert_rows_equal(
        resolved_df.select("codon", "amino_acid"), [("ATG", "Start"), ("GTG", "Start")]
    )
    with pytest.raises(ValueError, match="line 5: fewer than three fields"):
        read_codon_table(
            spark, write(tmp_path / "b.txt", [*lines, "Lysine\tK\t"]), compat=compat
        )


def test_reads_gzipped_text_with_invalid_utf8(spark, tmp_path):
    # The 0xFF byte is intentionally invalid UTF-8.
    (tmp_path / "in.fa.gz").write_bytes(gzip.compress(b">name\nAC\xffGT\n\nTT"))
    assert_rows_equal(
        read_sequence_lines(spark, str(tmp_path)), [("AC�GT",), ("",), ("TT",)]
    )


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    rng = random.Random(2)
    files = {
        f"{n}.fa": [
            random_bases(rng, rng.choice([0, 5, 60, 900])) for _ in range(40 * n)
        ]
        for n in range(4)
    }
    for name, lines in files.items():
        write(tmp_path / name, lines)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = read_fasta_files(spark, str(tmp_path)).collect()
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        [(Path(row.file_path).name, row.line_no, row.line) for row in rows], expected
    )
    assert len({row.file_id for row in rows}) == 3
