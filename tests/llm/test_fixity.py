import gzip
import hashlib
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from strandwatch.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_mismatched_leaves,
)
from strandwatch.llm.warc import read_records, build_resource_record
from tests.comparing import assert_rows_equal, session_settings
from tests.llm.corpus import frame

REPLICAS = ["a", "b", "c"]
SCHEMA = "replica string, archive string, offset bigint, record binary"


def sha256(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_merkle_tree_traversal_locates_corrupt_records(spark):
    # Synthetic records with injected corruption.
    records = {
        (replica, archive, 100 * n): f"{archive} {n}".encode()
        for replica in REPLICAS
        for archive, n_records in (("big", 64), ("fine", 2), ("lost", 1))
        for n in range(n_records)
    }
    records["a", "big", 300] = b"x" * 300_000
    records["b", "big", 1000] = None
    records["b", "big", 6350] = b"appended"
    records["c", "big", 4250] = records.pop(("c", "big", 4100))
    del records["c", "big", 2000], records["b", "lost", 0]
    rows = [(*location, record) for location, record in records.items()]
    edge_case_rows = [
        rows[0],
        ("a", None, 0, b"?"),
        ("a", "big", None, b"?"),
        (None, "fine", 0, b"?"),
        ("z", "fine", 0, b"?"),
    ]
    trees = build_merkle_trees(
        frame(spark, rows + edge_case_rows, SCHEMA).withColumn("node", lit(1)),
        range_bytes=200,
        fan_out=8,
    )

    assert_rows_equal(
        find_mismatched_leaves(trees, REPLICAS),
        [("lost", 0), *(("big", n) for n in (1, 5, 10, 20, 21, 31))],
    )
    audit = audit_replicas(trees, REPLICAS).collect()
    expected = [
        *(
            ("big", "a", "altered", 300),
            ("big", "b", "altered", 1000),
            ("big", "b", "extra", 6350),
        ),
        *(
            ("big", "c", "moved", 4250),
            ("big", "c", "missing", 2000),
            ("lost", "b", "missing", 0),
        ),
        *((None, "a", "unplaced", 0), ("big", "a", "unplaced", None)),
        *(("fine", replica, "intact", None) for replica in "abc"),
        *(("lost", replica, "intact", None) for replica in "ac"),
    ]
    assert_rows_equal(
        [(row.archive, row.replica, row.status, row.offset) for row in audit], expected
    )
    leaf = sha256("leaf", f"0:6:{sha256('fine 0')}", f"100:6:{sha256('fine 1')}")
    parent = sha256("inner", f"0:{leaf}")
    assert {row.root for row in audit if row.archive == "fine"} == {
        sha256("inner", f"0:{parent}")
    }


def test_reads_files_in_splits_and_breaks_ties_by_first_replica(spark, tmp_path):
    pages = frame(
        spark, [(0, None), *((n, f"<p>é {'x' * 7 * n}</p>") for n in range(1, 40))]
    ).orderBy("doc_id")
    record_id = format_string("urn:%d", "doc_id")
    uri = lit("https://example.org/")
    record_col = build_resource_record(record_id, uri, lit("2024"), col("text"))
    records = [bytes(row[0]) for row in pages.select(record_col).collect()]
    assert (
        records[1].startswith(b"WARC/1.1\r\n")
        and b"Content-Length: 17\r\n\r\n<p>" in records[1]
    )
    offsets = list(accumulate(map(len, records), initial=0))
    content = b"".join(records)
    # Simulate corruption by overwriting one byte of a record, which leaves invalid UTF-8.
    corrupted = content[: offsets[17] + 50] + b"\xff" + content[offsets[17] + 51 :]
    for replica, uncompressed in (("a", content), ("b", corrupted)):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "1.warc").write_bytes(uncompressed)
        (tmp_path / replica / "2.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        replica_dfs = [
            read_records(spark, str(tmp_path / name)).withColumn("replica", lit(name))
            for name in "ab"
        ]
    assert_rows_equal(
        replica_dfs[0],
        [
            (name, *record, "a")
            for name in ("1.warc", "2.warc.gz")
            for record in zip(offsets, records)
        ],
    )
    audit = audit_replicas(
        build_merkle_trees(reduce(DataFrame.union, replica_dfs)), ["a", "b"]
    ).filter("status != 'intact'")
    assert_rows_equal(
        audit.select("archive", "replica", "status", "offset"),
        [("1.warc", "b", "altered", offsets[17])],
    )


def test_preserves_corrupt_version_lines_on_read(spark, tmp_path):
    # Synthetic records with corruption injected into their version lines.
    version = b"WARC/1.1\r\n"
    first = b"WARC/1.1\r\nfirst\r\n\r\n"
    second = b"WARC/1.1\r\nsecond\r\n\r\n"
    files = {
        "intact": [first, second],
        "overwritten": [b"X" + first[1:], second],
        "lost": [first.removeprefix(version), second],
        "preceded": [b"junk", first, second],
        "doubled": [first, version, second],
        "empty": [],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(records))
    expected = [
        (name, *offset_and_record)
        for name, records in files.items()
        for offset_and_record in zip(accumulate(map(len, records), initial=0), records)
    ]
    assert_rows_equal(read_records(spark, str(tmp_path)), expected)
