"""Online, bounded-memory packing of tokenized documents into training sequences."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandwatch.llm.steps import settings, materialize
from strandwatch.llm.text_batches import (
    SMALL_ARROW_BATCH_CONF,
    as_bytes,
    bounded_slices,
)
from strandwatch.llm.tokenizing import ID_BYTES, WordCachingEncoder, read_tokenizer

WINDOW_SCHEMA = (
    "is_open boolean, ids binary, "
    "pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
)
WINDOWS_PER_BATCH = 512
LEFTOVERS_PER_TASK = 4096
# The Parquet reader loads 4,096 rows per batch, and each sequence is several kilobytes.
# Batches never span row groups, so small row groups limit memory use.
SMALL_ROW_GROUP_CONF = {"parquet.block.size": str(2**20)}

_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


@dataclass(frozen=True)
class Packer:
    """Best-fit bin packer with at most ``n_open`` open windows of ``length`` tokens.

    If a window would close with more than ``max_padding`` unused tokens, a piece is split to fill it.
    When ``max_padding`` equals ``length``, only documents longer than a window are split.
    """

    length: int = 1024
    n_open: int = 64
    max_padding: int = 8

    def place(
        self, documents: Iterable[Piece], open_windows: list[Window]
    ) -> Iterator[Window]:
        """Yield windows as they close. ``open_windows`` is updated in place and kept sorted fullest first."""
        for document in documents:
            for start in range(0, document.length, self.length):
                piece = document.part(start, start + self.length)
                if (
                    len(open_windows) == self.n_open
                    and open_windows[-1].room < piece.length < self.length
                ):
                    fullest = open_windows.pop(0)
                    if (capacity := fullest.room) > self.max_padding:
                        fullest.add(piece.part(0, capacity))
                        piece = piece.part(capacity, piece.length)
                    yield fullest
                best_index = bisect_left(
                    open_windows, piece.length, key=_get_remaining_capacity
                )
                window = (
                    open_windows.pop(best_index)
                    if best_index < len(open_windows)
                    else Window(self.length)
                )
                window.add(piece)
                if window.room:
                    insort(open_windows, window, key=_get_remaining_capacity)
                else:
                    yield window

    def drain(self, open_windows: list[Window]) -> Iterator[Window]:
        """Flush the open windows, filling the fullest with pieces from the emptiest."""
        while open_windows:
            window = open_windows.pop(0)
            while open_windows and window.room > self.max_padding:
                emptiest = open_windows[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                if piece.length > window.room:
                    emptiest.add(piece.part(window.room, piece.length))
                window.add(piece.part(0, window.room))
                if not emptiest.pieces:
                    open_windows.pop()
            yield window


def _to_record_batches(
    windows: Iterable[Window], is_open: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_piece_records(pieces: list[Piece]) -> list[tuple]:
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        return [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, pos)
            for piece, pos in zip(pieces, offsets)
        ]

    for batch in batched(windows, WINDOWS_PER_BATCH):
        ids = [b"".join(piece.ids for piece in w.pieces) for w in batch]
        yield pa.record_batch(
            [[is_open] * len(batch), ids, [to_piece_records(w.pieces) for w in batch]],
            schema,
        )


def _piece_ids() -> Column:
    return substring(
        "ids",
        (col("offset") * ID_BYTES + 1).cast("int"),
        (col("length") * ID_BYTES).cast("int"),
    )


def pack_documents(
    documents: DataFrame,
    packer: Packer = Packer(),
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into ``sequence_id, ids, pieces`` rows that contain every token exactly once.

    ``ids`` holds unpadded token IDs as little-endian unsigned 32-bit integers. ``pieces`` maps them back to
    documents: each entry covers ``length`` tokens at ``offset`` in the sequence, taken from position ``start``
    of document ``doc_id``, which has ``doc_tokens`` tokens in total.

    Each partition is packed in a single streaming pass: a piece goes to the best-fitting open window, and
    the fullest window is closed if none is available. Only the windows still open at the end are shuffled,
    and they are merged a few thousand per task. Sequences are materialized with their IDs so that executor
    loss cannot change them.

    Every document ends with ``eos_token_id``, the only token of a null or empty document. Duplicate rows and
    rows with a null ID are packed like any other. Ties between windows go to the oldest. Other columns are
    ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(WINDOW_SCHEMA))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in batches:
            encoder = encoder or WordCachingEncoder(tokenizer_broadcast.value)
            doc_ids = batch["doc_id"].to_pylist()
            texts = as_bytes(batch["text"])
            for chunk in bounded_slices(texts):
                for doc_id, ids in zip(doc_ids[chunk], encoder.encode(texts[chunk])):
                    yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_windows = []
        yield from _to_record_batches(
            packer.place(tokenize_batches(batches), open_windows), False, schema
        )
        yield from _to_record_batches(open_windows, True, schema)
        # The Python worker outlives the task and would otherwise hold the word cache's memory while idle.
        pa.default_memory_pool().release_unused()

    def repack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_windows = []
        pieces = (Piece(**row) for batch in batches for row in batch.to_pylist())
        yield from _to_record_batches(packer.place(pieces, open_windows), False, schema)
        yield from _to_record_batches(packer.drain(open_windows), False, schema)

    def assign_sequence_ids(windows: DataFrame, parity: int) -> DataFrame:
        with settings(
            windows.sparkSession, SMALL_ARROW_BATCH_CONF | SMALL_ROW_GROUP_CONF
        ):
            return materialize(
                windows.withColumn(
                    "sequence_id", 2 * monotonically_increasing_id() + parity
                )
            )

    packed = assign_sequence_ids(
        documents.select(col("doc_id").cast("long"), "text").mapInArrow(
            pack_partition, WINDOW_SCHEMA
        ),
        0,
    )
    partial_windows = packed.where("is_open")
    pieces = (
        partial_windows.repartition(partial_windows.count() // LEFTOVERS_PER_TASK + 1)
        .select("ids", inline("pieces"))
        .select("doc_id", "start", "doc_tokens", _piece_ids().alias("ids"))
        .sortWithinPartitions(F.length("ids").desc(), "doc_id", "start")
    )
    repacked = assign_sequence_ids(
        pieces.mapInArrow(repack_partition, WINDOW_SCHEMA), 1
    )
    return (
        packed.where(~col("is_open"))
        .union(repacked)
        .select("sequence_id", "ids", "pieces")
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece from `pack_documents`, with the CRC-32 of its token IDs as stored in the sequence."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    checksum = crc32(_piece_ids()).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
