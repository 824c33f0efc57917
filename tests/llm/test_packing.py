import json
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from strandwatch.llm import packing
from strandwatch.llm.packing import Packer, Piece, pack_documents, build_piece_manifest
from strandwatch.llm.text_batches import as_bytes
from strandwatch.llm.tokenizing import WordCachingEncoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "1",
    "é",
    "—",
    "𝛑",
    "!",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return WordCachingEncoder(read_tokenizer())


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode(as_bytes(pa.array(texts, pa.string())))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(plain_ids, texts)
    )


def test_encodes_plain_words_once_without_splitting_regardless_of_trailing_punctuation(
    plain_ids, monkeypatch
):
    encoder = WordCachingEncoder(read_tokenizer())
    learned_words = []
    original_learn = encoder._learn
    monkeypatch.setattr(
        encoder,
        "_learn",
        lambda words: (learned_words.extend(words), original_learn(words)),
    )
    text = " crème, crème. crème walking! walking слово"
    assert np.frombuffer(
        encoder.encode(as_bytes(pa.array([text])))[0], "<u4"
    ).tolist() == plain_ids(text)
    assert sorted(learned_words) == [b"!", b",", b"."] and len(encoder._known) == 6


def test_matches_reference_tokenizer_on_arbitrary_characters_in_words(
    encoder, plain_ids
):
    texts = [
        f"{char}a b{char} c{char}d it's{char} {char}".encode()
        for char in map(chr, range(0x600))
    ]
    # Synthetic invalid UTF-8.
    texts += [b"ab\xffcd \xff a\xc3 b\xa9c \xc1\x81 a\xc3, end\n"]
    encoded = encoder.encode(as_bytes(pa.array(texts)))
    expected = [plain_ids(text.decode(errors="replace")) for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_respects_added_tokens_and_ignore_merges():
    extended_tokenizer = Tokenizer.from_str(read_tokenizer())
    ignore_merges_config = json.loads(read_tokenizer())
    extended_tokenizer.add_tokens(["c++", "zzq"])
    ignore_merges_config["model"].update(ignore_merges=True, merges=[])
    text = "the c++ and azzqb, walking"
    for tokenizer_json in (
        extended_tokenizer.to_str(),
        json.dumps(ignore_merges_config),
    ):
        [ids] = WordCachingEncoder(tokenizer_json).encode(as_bytes(pa.array([text])))
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == Tokenizer.from_str(tokenizer_json).encode(text).ids
        )


def test_cache_memory_stays_bounded_with_long_words(plain_ids):
    # Synthetic runs of control characters: each is a single word that encodes to one token per byte.
    texts = [f"{n}" + "\x01\x02" * 2**17 + " and so on" for n in range(16)]
    encoder = WordCachingEncoder(read_tokenizer())
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for text in texts:
            [ids] = encoder.encode(as_bytes(pa.array([text])))
            assert (
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_bytes
                < 32 * 2**20
            )
    finally:
        tracemalloc.stop()
    assert np.frombuffer(ids, "<u4").tolist() == plain_ids(texts[-1])


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_packer_uses_best_fit_and_closes_fullest_window():
    open_windows = []
    closed_windows = list(
        Packer(length=10, n_open=2, max_padding=10).place(
            make_pieces(5, 7, 2, 6, 4), open_windows
        )
    )
    assert [
        [piece.length for piece in window.pieces]
        for window in closed_windows + open_windows
    ] == [[7, 2], [6, 4], [5]]


def test_open_window_count_and_padding_stay_bounded():
    packer = Packer()
    open_windows = []
    lengths = random.Random(1).choices(range(1, 3000), k=2000)
    closed_windows = []
    for window in packer.place(make_pieces(*lengths), open_windows):
        assert len(open_windows) <= packer.n_open
        closed_windows.append(window)
    closed_windows += packer.drain(open_windows)
    assert all(0 <= window.room <= packer.max_padding for window in closed_windows[:-1])
    assert sum(
        piece.length for window in closed_windows for piece in window.pieces
    ) == sum(lengths)


def test_packed_sequences_round_trip_every_document(spark, plain_ids):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(37 * n % 900, n) for n in range(150)),
                generate_prose(20_000, 1),
                " a" * 1023,
            ]
        )
    )
    rows = [*texts.items(), (20, texts[20]), (None, "no id")]
    expected = {doc_id: [*plain_ids(text), 0] for doc_id, text in rows}
    sequences = pack_documents(
        frame(spark, rows).withColumn("ids", lit(1)).repartition(3), Packer(n_open=8)
    )
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences.collect()
    }

    sequence_lengths = Counter()
    token_coverage = Counter()
    for piece in build_piece_manifest(sequences).orderBy("offset").collect():
        token_ids = ids_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert (
            token_ids.tolist()
            == expected[piece.doc_id][piece.start : piece.start + piece.length]
            != []
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids),
            len(expected[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        token_coverage.update(
            (piece.doc_id, piece.start + i) for i in range(piece.length)
        )
    assert token_coverage == Counter(
        (doc_id, i) for doc_id, _ in rows for i in range(len(expected[doc_id]))
    )
    assert (
        max(sequence_lengths.values()) == 1024
        and sum(length < 1016 for length in sequence_lengths.values()) <= 1
    )


def test_reads_and_writes_large_partition_in_small_batches(
    spark, plain_ids, monkeypatch
):
    def as_bytes_with_size_limit(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 2 * 2**20:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return as_bytes(texts)

    monkeypatch.setattr(packing, "as_bytes", as_bytes_with_size_limit)
    texts = [generate_prose(700, n) for n in range(1000)]
    sequences = pack_documents(frame(spark, list(enumerate(texts))).repartition(1))
    assert build_piece_manifest(sequences).agg(F.sum("length")).first()[0] == sum(
        len(plain_ids(text)) + 1 for text in texts
    )
    file_metadata = [pq.read_metadata(path) for path in sequences.inputFiles()]
    assert (
        max(
            metadata.row_group(n).num_rows
            for metadata in file_metadata
            for n in range(metadata.num_row_groups)
        )
        < 1000
    )
