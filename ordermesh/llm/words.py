"""Vectorized word tokenization of text batches, without creating Python strings."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermesh.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    sliding_uint64_view,
    mix64,
    pack_texts,
    places,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# NON_SPACE splits words on ASCII whitespace; ALPHANUMERIC also splits on ASCII punctuation.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedTexts:
    """A batch of texts, ASCII-lowercased and split into words. A null text has no words.

    Attributes:
        data: the concatenated bytes of all texts, each followed by a newline.
        text_bounds: byte offsets of the texts in ``data``.
        starts, ends: start and end byte offsets of each word in ``data``.
        bounds: word index boundaries of each text.
    """

    def __init__(self, texts: pa.Array, word_byte_class: bytes) -> None:
        lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        self.data, self.text_bounds = pack_texts(
            pc.binary_join_element_wise(lowered, "", "\n")
        )
        word_boundaries = np.flatnonzero(
            np.diff(self.bytes_in(word_byte_class), prepend=False)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self._chunks = sliding_uint64_view(self.data + bytes(8))

    def bytes_in(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match a ``byte_class`` table."""
        return np.frombuffer(self.data.translate(table), bool)

    def beginnings(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word as an integer."""
        return (
            self._chunks[self.starts]
            & _PREFIX_MASKS[np.minimum(self.ends - self.starts, size)]
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.beginnings(8) + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

        long_word_indices = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_indices] - 1) // 8
        chunk_bounds = lengths_to_bounds(chunk_counts)
        word_indices = np.repeat(long_word_indices, chunk_counts)
        offsets = 8 * (places(chunk_bounds) + 1)
        chunks = self._chunks[self.starts[word_indices] + offsets]
        chunks &= _PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        chunk_hashes = mix64(chunks - offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_word_indices] += np.add.reduceat(chunk_hashes, chunk_bounds[:-1])
        return hashes
