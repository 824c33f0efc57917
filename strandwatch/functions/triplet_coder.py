"""Vectorized NumPy encoding of the triplet at every position in an Arrow batch of texts.

Spark cannot look up triplets without exploding them into one row each. Operators for which that is too
expensive use this encoder inside their tasks, and leave partitioning, merging and counting to Spark.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise, product, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandwatch.functions.genetic_code import NUCLEOTIDES

# Sentinel for characters outside the encoder's alphabet. Valid text never contains a lone surrogate.
OTHER_LETTER = "\ud800"
# Approximate number of characters encoded per chunk, which bounds task memory.
CHUNK_SIZE = 2**20


@dataclass(frozen=True)
class EncodedTexts:
    """The encoded texts of ``rows``, concatenated. Each starts at a multiple of 3 and has 3 to 5 trailing zeros.

    As a result, ``codes[f::3]`` is frame f + 1 of all texts, with at least one zero between adjacent texts.
    """

    rows: pa.RecordBatch
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    spans: np.ndarray

    def leading(self, counts: np.ndarray | int) -> np.ndarray:
        """Return a mask selecting the first ``counts`` positions of each text."""
        counts = np.clip(counts, 0, self.lengths)
        return _build_run_length_mask(counts, self.spans - counts)


def _build_run_length_mask(
    true_lengths: np.ndarray, false_lengths: np.ndarray
) -> np.ndarray:
    return np.repeat(
        np.tile([True, False], len(true_lengths)),
        np.column_stack([true_lengths, false_lengths]).ravel(),
    )


def _triplet_keys(code_points: np.ndarray) -> np.ndarray:
    """Pack each window of three code points into an integer key that preserves lexicographic order."""
    return code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]


class TripletCoder:
    """Encodes each position as the index of ``label_fn(token)`` in ``labels``, or 0 for None.

    The token is the triplet starting at that position, or the shorter suffix at the end of the text. Triplets
    over ``letters`` use a dense lookup table. ``codons`` with other letters use binary search in a sorted array,
    so the cost of a codon table grows with its length rather than its alphabet size.
    """

    def __init__(
        self,
        letters: Iterable[str],
        label_fn: Callable[[str], str | None],
        codons: Iterable[str] = (),
    ):
        code_points = sorted(set(map(ord, letters)))
        alphabet = ["", OTHER_LETTER, *map(chr, code_points)]
        extra_codons = sorted(
            codon for codon in codons if not set(codon) <= set(alphabet)
        )
        tokens = (
            "".join(takewhile(bool, triplet)) for triplet in product(alphabet, repeat=3)
        )
        token_labels = [
            label_fn(token) if token else None for token in (*tokens, *extra_codons)
        ]
        self.labels = [None, *sorted(set(token_labels) - {None})]

        label_to_code = {label: code for code, label in enumerate(self.labels)}
        self._codes = np.array(
            [label_to_code[label] for label in token_labels],
            np.min_scalar_type(len(label_to_code)),
        )
        self._radix = len(alphabet)
        self._letters = np.ones(
            max(code_points, default=0) + 2, np.min_scalar_type(len(token_labels))
        )
        self._letters[code_points] = range(2, self._radix)
        self._odd_keys = _triplet_keys(
            np.array([*map(ord, "".join(extra_codons))], np.int64)
        )[::3]

    @classmethod
    def of_labels(cls, labels: Mapping[str, str]) -> "TripletCoder":
        """Build an encoder from a triplet-to-label mapping. All other tokens are unlabeled."""
        return cls(set("".join(labels)) & set(NUCLEOTIDES), labels.get, labels)

    @classmethod
    def of_codons(cls, codons: Iterable[str]) -> "TripletCoder":
        """Build an encoder that uses each given codon as its own label."""
        return cls.of_labels({codon: codon for codon in codons})

    def table(
        self, value_fn: Callable[[str], object], default: object, dtype: type
    ) -> np.ndarray:
        """Build a lookup array mapping each code to ``value_fn(label)``, and code 0 to ``default``."""
        return np.array([default, *map(value_fn, self.labels[1:])], dtype)

    def encode(
        self, batches: Iterable[pa.RecordBatch], column: str
    ) -> Iterator[EncodedTexts]:
        for batch in filter(len, batches):
            texts = batch[column].cast(pa.string()).fill_null("")
            lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
            chunk_boundaries = (
                np.flatnonzero(np.diff(np.cumsum(lengths) // CHUNK_SIZE)) + 1
            )
            for start, end in pairwise([0, *chunk_boundaries, len(batch)]):
                yield self._encode(
                    batch[start:end].drop_columns(column),
                    texts[start:end],
                    lengths[start:end],
                )

    def _encode(
        self, rows: pa.RecordBatch, texts: pa.Array, lengths: np.ndarray
    ) -> EncodedTexts:
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts), ""
        )[0].as_py()
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        spans = lengths + 3 + -lengths % 3
        letter_ids = np.zeros(spans.sum() + 2, self._letters.dtype)
        letter_ids[:-2][_build_run_length_mask(lengths, spans - lengths)] = (
            self._letters.take(code_points, mode="clip")
        )
        codes = self._codes.take(
            (letter_ids[:-2] * self._radix + letter_ids[1:-1]) * self._radix
            + letter_ids[2:]
        )
        if len(self._odd_keys):
            padded_code_points = np.full(len(letter_ids), -1, np.int64)
            padded_code_points[letter_ids > 0] = code_points
            keys = _triplet_keys(padded_code_points)
            indices = np.searchsorted(self._odd_keys, keys)
            is_extra_codon = self._odd_keys.take(indices, mode="clip") == keys
            codes[is_extra_codon] = self._codes[
                self._radix**3 + indices[is_extra_codon]
            ]
        return EncodedTexts(rows, codes, np.cumsum(spans) - spans, lengths, spans)
