"""Small test tables covering edge cases. All sequences, hosts and malformed lines are synthetic."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strandwatch.functions.genetic_code import (
    NAMES,
    STANDARD_SYMBOLS,
    STOP_CODONS,
    TRIPLETS,
    opposite_codon,
)
from strandwatch.operators.sequences.codon_tables import AminoAcid
from strandwatch.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
STANDARD_CODE = {
    codon: AminoAcid(NAMES[symbol], symbol)
    for codon, symbol in sorted(STANDARD_SYMBOLS.items())
}
SENSE_CODONS = [codon for codon in TRIPLETS if codon not in STOP_CODONS]
START_TIME = datetime(2024, 3, 3, 22, 0, 0)

# Deliberately malformed log lines, mapped to their expected parse errors.
MALFORMED_LINES = {
    None: "empty",
    "": "empty",
    "3": "fields",
    "2,16,Mar  1 09:15:02,web-1,app:": "fields",
    "<34>Mar  1 09:15:02 web-1 app: no commas": "fields",
    "<191>x": "fields",
    "<192>x": "fields",
    "<003>x": "fields",
    "<0003>x": "fields",
    "Panic,": "fields",
    "errors,": "fields",
    "ERROR,16,Mar  1 09:15:02,web-1,app:,by name": "severity",
    "crıt,16,Mar  1 09:15:02,web-1,app:,dotless i": "severity",
    "10,16,Mar  1 09:15:02,web-1,app:,two digits": "severity",
    "8,16,Mar  1 09:15:02,web-1,app:,out of range": "severity",
    "３,16,Mar  1 09:15:02,web-1,app:,wide digit": "severity",
    " 3,16,Mar  1 09:15:02,web-1,app:,padded": "severity",
    "3,24,Feb 30 09:15:02,,app:,several faults": "facility",
    "3,016,Mar  1 09:15:02,web-1,app:,x": "facility",
    "3,,Mar  1 09:15:02,web-1,app:,x": "facility",
    "3,16,Feb 30 09:15:02,web-1,app:,x": "time",
    "3,16,Apr 31 09:15:02,web-1,app:,x": "time",
    "3,16,Mar  0 09:15:02,web-1,app:,x": "time",
    "3,16,mar  1 09:15:02,web-1,app:,x": "time",
    "3,16,Mar   1 09:15:02,web-1,app:,x": "time",
    "3,16,Mar  1 24:00:00,web-1,app:,x": "time",
    "3,16,Mar  1 23:59:60,web-1,app:,x": "time",
    "3,16,Mar  1 9:15:02,web-1,app:,x": "time",
    "3,16,Mar  1 09:15:02,,app:,x": "host",
}
# Deliberately malformed alert payloads.
BROKEN_ALERTS = [
    *(
        None,
        "",
        "plain",
        "{}",
        "[]",
        '[{"a":"3"}]',
        '{"a":3}',
        '{"a":null}',
        '{"a":{"b":"3"}}',
        '{"a":"3',
    ),
    *(
        '{"a":"3","b":"3"}',
        '{"a":"3","a":"3"}',
        "{'a':'3'}",
        '{"a":"3"} x',
        '{"a":"3",}',
        '{"a":"3\t"}',
    ),
]


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to a data directory as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def codon_table_lines(stray_tab: bool = False) -> list[str]:
    """Return the standard genetic code as codon table lines, optionally with an extra tab after Valine."""
    codons_by_amino_acid = defaultdict(list)
    for codon, amino_acid in STANDARD_CODE.items():
        codons_by_amino_acid[amino_acid].append(codon)
    lines = [
        f"{name} \t{symbol}\t{', '.join(codons)} "
        for (name, symbol), codons in codons_by_amino_acid.items()
    ]
    return (
        [line.replace("Valine \t", "Valine\t\t") for line in lines]
        if stray_tab
        else lines
    )


def random_bases(rng: random.Random, length: int, alphabet: str = "ACGT") -> str:
    return "".join(rng.choices(alphabet, k=length))


def random_gene(
    rng: random.Random, n_codons: int, weights: list[float] | None = None
) -> str:
    return (
        "ATG"
        + "".join(rng.choices(SENSE_CODONS, weights, k=n_codons - 2))
        + rng.choice(STOP_CODONS)
    )


def wrap_sequence(sequence: str, width: int = 60) -> list[str]:
    return [sequence[start : start + width] for start in range(0, len(sequence), width)]


def number_lines(
    key: object, lines: list, first: int = 1, step: int = 1
) -> list[tuple]:
    return [(key, first + step * index, line) for index, line in enumerate(lines)]


def format_log_line(
    severity: int,
    timestamp: datetime,
    host: str,
    tag: str = "app:",
    message: str = "text",
) -> str:
    return f"{severity},16,{timestamp:%b} {timestamp.day:2} {timestamp:%H:%M:%S},{host},{tag},{message}"


def _edge_case_fasta_rows(rng: random.Random) -> list[tuple]:
    def make_gene(n_codons: int) -> str:
        return "TAA" + random_gene(rng, n_codons)

    sequences = [
        make_gene(100)[3:],
        opposite_codon(make_gene(100)[3:]),
        "C" + make_gene(99) + "GG" + opposite_codon(make_gene(99)),
        "AC"
        + make_gene(150)
        + "T"
        + opposite_codon(make_gene(210))
        + random_bases(rng, 101)
        + make_gene(400)
        + "A",
        make_gene(260)[:390] + "n" + make_gene(260)[391:],
        make_gene(140)[:-3],
        "N" * 10 + "ACGT" + "Nn" * 40 + "A" + "N" * 9 + "é" + "n" * 10,
        "N" * 200,
        "G"
        + "CAG" * 10
        + "T"
        + "CAGCAA" * 30
        + "cag"
        + "CAG" * 9
        + "A" * 70
        + "TAA" * 12,
        random_bases(rng, 1000, "ACGTACGTACGTacgtNUV-é𝛑"),
        random_bases(rng, 498) + "TAATGA" + random_bases(rng, 497),
        "A",
        "AT",
        "TAA",
    ]
    rows = []
    for file_id, width in ((1, 60), (2, 7), (3, 100_000), (-4, 61)):
        lines = [
            line
            for n, sequence in enumerate(sequences)
            for line in (f">r{n} CAT", *wrap_sequence(sequence, width))
        ]
        rows += number_lines(
            file_id,
            lines,
            first=-50 if file_id < 0 else 1,
            step=5000 if file_id == 2 else 1,
        )
    irregular_lines = [
        *(
            "ACGTAC",
            " ",
            "VAA",
            ">",
            "AT G\tAA",
            "",
            "\t",
            "AAAV",
            "> no name",
            ">twice",
            ">twice\tagain",
            "  ",
        ),
        *(
            ">Twice",
            ";a comment",
            " >not a header",
            "V",
            "NN",
            "GUUAUG",
            "ATG" * 41 + "é",
            ">last",
        ),
    ]
    rows += (
        number_lines(5, irregular_lines)
        + number_lines(6, ["ATGGCC", "TTT"])
        + number_lines(7, [">only"])
        + number_lines(10, ["ATG"])
    )
    # Shuffle in chunks of five rows, preserving the order within each chunk.
    chunks = [rows[start : start + 5] for start in range(0, len(rows), 5)]
    return [row for chunk in rng.sample(chunks, len(chunks)) for row in chunk]


def _edge_case_log_lines(rng: random.Random) -> list[tuple[datetime, str | None]]:
    hosts = ["web-1", "web-1", "web-1", "WEB-1", "db-2", "db-22", "cäche 3"]
    tags = ["app:", "app[12]:", "App:", "", "cron", "[7]:"]
    messages = [
        "",
        "ok",
        'say "hi" \\ \t\x01\x1f\x7f\u2028 é𝛑',
        "a,b,,c ",
        "task a1 took  7ms",
        "x" * 3000,
    ]
    # Time gaps at, just below and just above the thresholds of the time-based jobs.
    gap_seconds = (
        [0] * 8
        + [1, 1, 2, 5, 9, 20] * 4
        + [59, 60, 119, 120, 121, 299, 300, 301, 599, 600, 601]
    )
    event_time, lines = START_TIME, []
    for index in range(900):
        event_time += timedelta(
            seconds={300: 21_600, 500: 21_601, 700: 90_000}.get(
                index, rng.choice(gap_seconds)
            )
        )
        message = rng.choice(
            [
                *messages,
                f"call to {rng.choice(hosts)}:74 and db-2 failed",
                f"lost {rng.choice(hosts)}",
            ]
        )
        host = "gone-9" if index < 5 else rng.choice(hosts)
        severity = rng.choice([0, 1, 2, 3, 3, 3, 4, 4, 5, 6, 7])
        lines.append(
            (
                event_time,
                format_log_line(severity, event_time, host, rng.choice(tags), message),
            )
        )
    lines += [lines[400]] * 3
    lines += [
        (
            event_time,
            format_log_line(n % 3 + 2, event_time, "web-1", message=f"flood {n}"),
        )
        for n in range(120)
    ]
    # In the test session's time zone, DST transitions skip the first of these timestamps and repeat the second.
    for timestamp in (
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(2024, 2, 29, 23, 59, 59),
    ):
        lines += [(timestamp, format_log_line(2, timestamp, "db-2"))] * 10
    lines += [
        (START_TIME, "0,00,Jan 01 00:00:00,db-2,,"),
        (START_TIME, "3,9,Dec  31 23:59:59,db-2,app,,"),
    ]
    return lines + [(START_TIME, line) for line in MALFORMED_LINES]


def _edge_case_syslog_rows(rng: random.Random) -> list[tuple]:
    partitions = [
        ("input", 0),
        ("input", 0),
        ("input", 1),
        ("INPUT", 0),
        ("input2", 0),
        ("edge.input", 3),
    ]
    delays = [
        timedelta(milliseconds=delay_ms)
        for delay_ms in (0, 0, 0, 1, 999, -500, 4_000_000)
    ]
    arrivals = [
        (event_time + rng.choice(delays), line)
        for event_time, line in _edge_case_log_lines(rng)
    ]
    offsets = Counter({("input", 1): 2**31 - 40})
    rows = [("junk", 0, 0, START_TIME, None, None)]
    for arrival_time, line in sorted(arrivals, key=lambda pair: pair[0]):
        partition = rng.choice(partitions)
        offsets[partition] += rng.choice([1] * 20 + [2, 3, 63, 64, 200])
        record = (
            *partition,
            offsets[partition],
            arrival_time,
            rng.choice([None, "key"]),
            line,
        )
        rows += [record] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def _edge_case_alert_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    def encode_alert(line: str) -> str:
        alert = {rng.choice([" err", "crit", "alert:"]): line}
        return json.dumps(
            alert, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    values = [*map(encode_alert, lines), '{"":""}', *BROKEN_ALERTS]
    return [
        ("output", offset % 2, offset, START_TIME, None, value)
        for offset, value in enumerate(values)
    ] * 2


def _sequence_tables(rng: random.Random) -> dict[str, list[tuple]]:
    irregular_codon_lines = [
        "\tX\tAAA",
        "Gap\tX\tNNN, NN,,nnn, NNN\textra",
        " \t\t ",
        "Gap 2\tY\tNNN\t\t",
        "é\té\tGé, ATG, GUU",
    ]
    registered_files = [
        (1, "Alpha", "standard.txt"),
        (2, "alpha", None),
        (3, "unknown", "broken.txt"),
        (-4, None, "Standard.txt"),
        (5, "Émile", "odd.txt"),
        (10, "Alpha", "stray_tab.txt"),
        (99, "Nobody", None),
    ]
    revisions = [
        (1, 1, ["ATGATG"]),
        (1, 2, [">CAT", "GCCGCC", "GCCGCC"]),
        (1, 2, [">CAT", "GCCGCC", "GCCGCC"]),
        (2, 1, ["ATG"]),
        (2, 2, [None]),
        (3, 1, [None]),
        (3, 5, ["TTTT"]),
        (6, 0, ["CCC"]),
        (50, 1, ["AAA"]),
    ]
    labels = [
        (1, True),
        (1, True),
        (1, False),
        (2, True),
        (7, True),
        (13, False),
        (15, None),
    ]
    peptides = [
        None,
        "",
        " qqqqqq ",
        "QQQQQQ",
        "W",
        "KK",
        "MX",
        "Q*",
        "ſſ",
        "Q" * 55,
        "WWWWW",
    ]
    return {
        "fasta_lines": _edge_case_fasta_rows(rng),
        "fasta_files": [
            (file_id, "same.fa", organism, code_file, START_TIME)
            for file_id, organism, code_file in registered_files
        ],
        "fasta_revisions": [
            (file_id, *row, START_TIME - timedelta(days=revision))
            for file_id, revision, lines in revisions
            for row in number_lines(revision, lines)
        ],
        "record_labels": [
            *((3, *label, False) for label in labels),
            (3, 19, False, True),
            (77, 1, True, True),
        ],
        "codon_table_lines": [
            *number_lines("standard.txt", codon_table_lines()),
            *number_lines("stray_tab.txt", codon_table_lines(stray_tab=True)),
            *number_lines("odd.txt", codon_table_lines()[:9] + irregular_codon_lines),
            *number_lines(
                "broken.txt", ["Lysine\tK\tAAA", "Glycine\tG\t\t", "Alanine A GCA"]
            ),
            *number_lines("blank.txt", ["", " \t"]),
        ],
        "peptide_probes": list(enumerate(peptides)),
    }


def _log_tables(rng: random.Random) -> dict[str, list[tuple]]:
    syslog_rows = _edge_case_syslog_rows(rng)
    lines = [row[-1] for row in syslog_rows if row[-1] is not None]
    old_timestamps = [
        START_TIME - timedelta(days=9, seconds=n // 20) for n in range(80)
    ]
    old_lines = [
        format_log_line(n % 5, ts, f"db-{n % 3}", message=f"m{n}")
        for n, ts in enumerate(old_timestamps)
    ]
    files = {
        "b.log": lines[100:400],
        "é.log": lines[140:170] * 2,
        "B.log": [*old_lines, "", "3"],
    }
    offsets = sorted(row[2] for row in syslog_rows if row[:2] == ("input", 0))
    later_commit_time = START_TIME + timedelta(hours=1)
    return {
        "syslog_records": syslog_rows,
        "alert_records": [
            *_edge_case_alert_rows(rng, lines[:150] + old_lines),
            ("OUTPUT", 0, 0, START_TIME, None, '{"a":"3"}'),
        ],
        "log_file_lines": [
            (*row, START_TIME)
            for path, content in files.items()
            for row in number_lines(path, content)
        ],
        "offset_commits": [
            ("alerts-main", "input", 0, offsets[-1], START_TIME),
            ("alerts-main", "input", 0, offsets[200], later_commit_time),
            ("alerts-main", "input", 0, offsets[200], later_commit_time),
            ("alerts-main", "input", 0, 5, later_commit_time),
            ("alerts-main", "INPUT", 0, 128, START_TIME),
            ("alerts-main", "input2", 0, 0, START_TIME),
            ("other", "input", 1, 2**31, START_TIME),
            ("other", "input", 0, offsets[-1] + 1, START_TIME),
            ("other", "gone", 0, 7, START_TIME),
        ],
        "alert_configs": [
            (1, "g", "input", "output", 5000, 3),
            (2, "g", r"edge\.input|input2", "a=b/c", 1, 7),
            (3, "g", "put", "o", 1, 0),
            (4, "g", "INPUT.*", "007", 1, 0),
            (5, "g", ".*put", "OUTPUT", 1, 3),
            (6, "g", "a)|(b", "o", 0, 3),
            (7, "g", "input", "o", 0, 9),
            (8, "g", "input", "o", 1, -1),
            (9, None, "(", "o", 1, 3),
            (10, "g", "input", "", 1, 3),
        ],
    }


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return _sequence_tables(rng) | _log_tables(rng)
