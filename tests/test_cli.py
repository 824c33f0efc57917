"""Tests for CLI commands, usage messages and exit codes."""

import uuid

import pytest

from strandwatch.cli.main import main
from strandwatch.plans.cross_checks import cross_check_sql
from strandwatch.sources.storage import CHECKPOINT_SETTING
from strandwatch.sources.tables import table_path
from tests.comparing import assert_rows_equal, fetch_sql_rows, read_text_output
from tests.made_up_tables import codon_table_lines


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["report", "a", "b"],
        ["frames", "a", "b", "c", "d"],
        ["alert", "topics", "local", "in", "out", "g", "5"],
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_1(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 1 and capsys.readouterr().err.startswith(
        "usage: strandwatch"
    )


def test_counting_commands(spark, tmp_path, capsys):
    (tmp_path / "in.fa").write_text(">CAT\nATG\n")
    (tmp_path / "code.txt").write_text("\n".join(codon_table_lines()))
    fasta_file, output_dir, code_file = (
        str(tmp_path / name) for name in ("in.fa", "out", "code.txt")
    )
    assert main(["report", fasta_file, output_dir, code_file]) == 0
    assert (
        read_text_output(tmp_path / "out")
        == "Histidine\t0\t1\t0\nMethionine\t1\t0\t0\n"
    )
    assert main(["frames", fasta_file, output_dir, code_file, "--corrected"]) == 0
    assert [read_text_output(tmp_path / f"out_RF{frame}") for frame in (1, 2, 3)] == [
        "(Methionine,1)\n",
        "",
        "",
    ]

    assert (
        main(["report", fasta_file, output_dir, code_file]) == 1
        and "already exists" in capsys.readouterr().err
    )
    assert (
        main(["report", fasta_file, output_dir + "2", fasta_file]) == 1
        and "fewer than three fields" in capsys.readouterr().err
    )
    assert main(["report", fasta_file + ".gone", output_dir + "2", code_file]) == 1


def test_ingest_alert_and_replay_resume_by_consumer_group(spark, tmp_path, caplog):
    landing_dir = tmp_path / "landed"
    topics_dir = str(tmp_path / "topics")
    group_id = f"group of {uuid.uuid4()}"
    landing_dir.mkdir()
    alert_args = [
        "alert",
        topics_dir,
        spark.sparkContext.master,
        "INPUT",
        "output",
        group_id,
        "5000",
        "3",
        "--once",
    ]
    files = [
        ("a.log", "3,first\n4,mild\n?\n", []),
        ("b.log", "3,second\n", ["--labels", "constant"]),
    ]
    for name, text, options in files:
        (landing_dir / name).write_text(text)
        assert (
            main(
                [
                    "ingest",
                    str(landing_dir),
                    topics_dir,
                    "input",
                    "--once",
                    "--state",
                    str(tmp_path / "state"),
                ]
            )
            == 0
        )
        assert main(alert_args + options) == 0
    assert caplog.messages == ["batch 0: dropped 1 malformed messages"]

    assert main(["replay", topics_dir, "output", str(tmp_path / "alerts")]) == 0
    replayed_df = (
        spark.read.parquet(str(tmp_path / "alerts"))
        .orderBy("msg_offset")
        .select("label", "line")
    )
    assert replayed_df.collect() == [(" err", "3,first"), ("alert:", "3,second")]


def test_stream_requires_persistent_checkpoint_location(
    spark, tmp_path, monkeypatch, capsys
):
    original_get = type(spark.conf).get

    def get_without_checkpoint_dir(conf, key, *default):
        return None if key == CHECKPOINT_SETTING else original_get(conf, key, *default)

    monkeypatch.setattr(type(spark.conf), "get", get_without_checkpoint_dir)
    topics_dir = str(tmp_path / "topics")
    alert_args = [
        "alert",
        topics_dir,
        spark.sparkContext.master,
        "input",
        "output",
        "g",
        "5000",
        "3",
        "--once",
    ]
    assert main(alert_args) == 1 and "--state" in capsys.readouterr().err
    assert main([*alert_args, "--state", str(tmp_path / "state")]) == 0


def test_arguments_after_threshold_are_ignored_with_warning(spark, tmp_path, caplog):
    alert_args = [
        "alert",
        str(tmp_path / "topics"),
        spark.sparkContext.master,
        "input",
        "output",
        "g",
        "5000",
        "3",
    ]
    assert (
        main(
            [*alert_args, "left", "over", "--once", "--state", str(tmp_path / "state")]
        )
        == 0
    )
    assert caplog.messages == ["ignoring the arguments after the threshold: left over"]


def test_imported_fasta_can_be_queried(spark, tmp_path):
    (tmp_path / "in.fa").write_text(">gene\nATGG\nCCTAA\n")
    assert main(["import-fasta", str(tmp_path / "in.fa"), str(tmp_path / "data")]) == 0
    assert (
        main(
            [
                "query",
                "translate_records",
                str(tmp_path / "data"),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    proteins_df = spark.read.parquet(str(tmp_path / "out")).select(
        "header_line_no", "frame", "residues"
    )
    assert_rows_equal(proteins_df, [(1, 1, "MA*"), (1, 2, "WP"), (1, 3, "GL")])


def test_monitor_runs_on_captured_records(spark, tmp_path, awkward_dir, capsys):
    capture_path = table_path(awkward_dir, "syslog_records")
    assert (
        main(
            [
                "monitor",
                "host-status",
                capture_path,
                "2024",
                "--once",
                "--state",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "gone-9" in capsys.readouterr().out


@pytest.mark.parametrize(
    "like",
    [
        "stream_alert_once",
        "syslog_alert_resume",
        "stream_alert_throttle",
        "stream_alert_fanout",
    ],
)
def test_alert_variants_publish_one_alert_per_cross_check_row(
    spark, tmp_path, awkward_dir, like
):
    tables = ("syslog_records", "offset_commits", "alert_configs")
    capture_path, commits_path, configs_path = (
        table_path(awkward_dir, table) for table in tables
    )

    def build_alert_args(pattern: str, *options: str) -> list[str]:
        return [
            "alert",
            capture_path,
            spark.sparkContext.master,
            pattern,
            "output",
            "alerts-main",
            "1",
            "3",
            *options,
        ]

    command = {
        "stream_alert_once": build_alert_args("input", "--distinct"),
        "syslog_alert_resume": build_alert_args("input", "--take-over", commits_path),
        "stream_alert_throttle": build_alert_args(".*input.*", "--throttle", "2024"),
        "stream_alert_fanout": ["fan-out", capture_path, configs_path],
    }[like]
    assert (
        main(
            [
                *command,
                "--once",
                "--state",
                str(tmp_path / "state"),
                "--sink",
                str(tmp_path / "topics"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "topics")).count() == len(
        fetch_sql_rows(cross_check_sql(like), awkward_dir)
    )


def test_totals_command_processes_only_new_files(spark, tmp_path, capsys):
    (tmp_path / "landed").mkdir()
    (tmp_path / "code.txt").write_text("\n".join(codon_table_lines()))
    landing_dir, code_file, state_dir = (
        str(tmp_path / name) for name in ("landed", "code.txt", "state")
    )
    for n_files in (1, 2):
        (tmp_path / "landed" / f"{n_files}.fa").write_text(">CAT\r\nATG\r\n")
        assert (
            main(["totals", landing_dir, code_file, "--once", "--state", state_dir])
            == 0
        )
        assert f"|Methionine|{n_files}  |0  |0  |" in capsys.readouterr().out


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert all(len(line.split()) > 4 for line in capsys.readouterr().out.splitlines())
