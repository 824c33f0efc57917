"""Byte-level BPE tokenization with a word cache, so each distinct word is encoded only once."""

import json
import os
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from strandwatch.llm.text_batches import flatten_bytes

ID_BYTES = 4
# About 600,000 words of prose. The limit is in bytes because text without spaces produces much longer words.
CACHED_BYTES = 24 * 2**20
WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
WORDS_PER_CALL = 256
# In UTF-8, non-ASCII whitespace starts with one of these bytes.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Words the pre-tokenizer won't split further: Latin, Greek and Cyrillic letters present in every Unicode version.
PLAIN_WORD_PATTERN = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f\u0391-\u03a1\u03a3-\u03ce\u0410-\u044f]+$"
# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = np.array(
    [
        256 + UNPRINTABLE_BYTES.index(n) if n in UNPRINTABLE_BYTES else n
        for n in range(256)
    ],
    "<u2",
)
# This byte never occurs in UTF-8, so a vocabulary trained on text has no merges that include it.
SEPARATOR_BYTE = b"\xff"


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_at_words or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves the text as it is"
        )
    return definition


def _divider_id(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> int | None:
    """Return the token id of `SEPARATOR_BYTE`, or None if the merge-only fast path is unsafe.

    The fast path requires that BPE merges on separator-joined words give the same ids as encoding each word.
    """
    model = tokenizer.model
    separator = SEPARATOR_BYTE.decode("latin-1")
    if (
        not isinstance(model, BPE)
        or model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    if not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    return (
        vocabulary[separator]
        if [token for token in vocabulary if separator in token] == [separator]
        else None
    )


class WordCachingEncoder:
    """Encoder that produces the same ids as the underlying tokenizer, several times faster.

    A byte-level BPE tokenizer never merges across a word's leading space, so texts can be split there and the
    words looked up in a cache. When ids depend only on BPE merges, words are also split from trailing punctuation,
    and plain words skip pre-tokenization, which costs more than merging. Special tokens are treated as ordinary text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._merger, self._divider_id = Tokenizer(self._tokenizer.model), _divider_id(
            self._tokenizer, vocabulary
        )
        self._known = WORD_CACHE_SCHEMA.empty_table()

    def _remember(
        self, words: list[bytes], ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        buffers = [None, pa.py_buffer(ID_BYTES * offsets), pa.py_buffer(ids)]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
        self._known = pa.concat_tables(
            [self._known, pa.table([words, packed_ids], schema=WORD_CACHE_SCHEMA)]
        )

    def _learn_plain(self, words: list[bytes]) -> None:
        joined = (
            np.frombuffer(SEPARATOR_BYTE.join([*batch, b""]), np.uint8)
            for batch in batched(words, WORDS_PER_CALL)
        )
        texts = (
            BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le") for data in joined
        )
        encoded = (
            self._merger.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        is_separator = ids == self._divider_id
        self._remember(
            words,
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode(errors="replace") for word in words]
        encoded = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(texts, WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        word_ends = np.cumsum([0, *map(len, map(str.encode, texts))])
        self._remember(
            words,
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, side="right"),
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        if self._known.nbytes > CACHED_BYTES:
            self._known = WORD_CACHE_SCHEMA.empty_table()
        n_cached = len(self._known)
        lookup = self._known.filter(pc.is_in(self._known["word"], unique_words))
        uncached = unique_words.filter(
            pc.invert(pc.is_in(unique_words, lookup["word"]))
        )
        if self._divider_id is not None and len(uncached):
            is_plain = pc.match_substring_regex(
                uncached.view(pa.large_string()), PLAIN_WORD_PATTERN
            )
            self._learn_plain(
                uncached.filter(is_plain).to_numpy(zero_copy_only=False).tolist()
            )
            uncached = uncached.filter(pc.invert(is_plain))
        if len(uncached):
            self._learn(uncached.to_numpy(zero_copy_only=False).tolist())
        lookup = pa.concat_tables([lookup, self._known[n_cached:]])
        return (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(unique_words, lookup["word"]))
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero((data[:-1] == 0x20) & (data[1:] > 0x20))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~np.isin(data[spaces + 1], UNICODE_SPACE_LEAD_BYTES)]] = (
            is_boundary[offsets]
        ) = True
        if self._divider_id is not None:
            is_letter = (data | 0x20) - ord("a") < 26
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        bounds = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        packed_ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return [
            packed_ids[start:end].tobytes()
            for start, end in pairwise(id_offsets[np.searchsorted(bounds, offsets)])
        ]
