"""Tests that configuration tables have no size limit."""

from collections import Counter

from strandwatch.operators.logs.configs import validate_alert_configs
from strandwatch.operators.sequences.codon_tables import (
    get_codon_dictionary,
    collect_genetic_code,
)
from strandwatch.operators.sequences.count_variants import compare_genetic_codes
from strandwatch.operators.sequences.file_counts import (
    count_by_file,
    count_with_registered_codes,
)
from strandwatch.sources.topics import Capture, FolderBroker
from strandwatch.streaming.alerting import fan_out_alerts
from strandwatch.streaming.runs import StreamRun
from tests.comparing import assert_rows_equal
from tests.made_up_tables import START_TIME, create_dataframe, number_lines


def test_supports_5000_alert_configs(spark, tmp_path):
    configs_df = create_dataframe(
        spark,
        "alert_configs",
        [(n, "g", f"in{n}x?", "output", 1, 3) for n in range(5000)],
    )
    topics = ["in7", "IN7X", "in4999", "in5000"]
    records_df = create_dataframe(
        spark,
        "syslog_records",
        [(topic, 0, 0, START_TIME, None, "2,severe") for topic in topics],
    )
    expected = [(n, None, *[{7: 2, 4999: 1}.get(n, 0)] * 2) for n in range(5000)]
    assert_rows_equal(validate_alert_configs(configs_df, records_df), expected)

    capture = Capture(str(tmp_path / "in.parquet"))
    broker = FolderBroker(str(tmp_path / "topics"))
    records_df.write.parquet(capture.path)
    fan_out_alerts(
        capture, broker, configs_df, StreamRun(str(tmp_path / "run"))
    ).awaitTermination()
    assert broker.read(spark, "output").count() == 3


def test_supports_codon_table_with_500_letters_and_40000_codons(spark):
    alphabet = [chr(0x4E00 + n) for n in range(500)]
    codons_by_name = {
        f"name {n}": [f"{a}A{b}" for b in alphabet[:80]] for n, a in enumerate(alphabet)
    } | {"plain": ["ACG"]}
    rows = number_lines(
        "standard.txt",
        [f"{name}\tX\t{','.join(codons)}" for name, codons in codons_by_name.items()],
    )
    codon_table_df = create_dataframe(spark, "codon_table_lines", rows)
    lines = ["ACG" + "A".join(alphabet), alphabet[0] + "A", alphabet[1]]
    name_by_codon = {
        codon: name for name, codons in codons_by_name.items() for codon in codons
    }
    counts = Counter(
        (name_by_codon.get(line[start : start + 3]), start % 3)
        for line in lines
        for start in range(len(line))
    )
    expected = [
        (1, name, *(counts[name, offset] for offset in range(3)))
        for name in {name for name, _ in counts} - {None}
    ]

    lines_df = create_dataframe(spark, "fasta_lines", number_lines(1, lines))
    files_df = create_dataframe(spark, "fasta_files", [])
    assert_rows_equal(
        count_with_registered_codes(lines_df, files_df, codon_table_df).drop(
            "code_file"
        ),
        expected,
    )
    assert_rows_equal(
        count_by_file(
            lines_df,
            collect_genetic_code(get_codon_dictionary(codon_table_df, "standard.txt")),
        ),
        expected,
    )


def test_compares_12000_codon_tables(spark):
    rows = [
        ("standard.txt", 1, "Start\tM\tATG"),
        *((f"{n}.txt", 1, "Other\tO\tATG") for n in range(12_000)),
    ]
    lines_df = create_dataframe(spark, "fasta_lines", number_lines(1, ["ATG"]))
    comparison_df = compare_genetic_codes(
        lines_df, create_dataframe(spark, "codon_table_lines", rows)
    ).drop("code_file")
    expected = [
        ("Start", 1, 1, 0, 0, 1),
        ("Start", 0, 1, 0, 1, 12_000),
        ("Other", 1, 0, 1, 0, 12_000),
    ]
    assert_rows_equal(comparison_df.groupBy(*comparison_df.columns).count(), expected)
