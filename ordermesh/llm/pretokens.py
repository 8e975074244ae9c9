"""Vectorized detection of byte-level BPE pre-token boundaries in a batch of texts."""

import sys

import numpy as np

# The standard split pattern of byte-level BPE. Merges never cross its matches, the pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE, _LETTER, _NUMBER = 1, 2, 3
_CLASS_PATTERNS = {_SPACE: r"\s+", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}


class PreTokenizer:
    """Locates the matches of ``SPLIT_PATTERN`` without materializing them as strings.

    Unicode versions disagree on which characters are letters and numbers, so the character classes
    are taken from the installed ``tiktoken``.
    """

    def __init__(self) -> None:
        from tiktoken import Encoding

        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "ignore")
        byte_vocab = {
            "mergeable_ranks": {bytes([n]): n for n in range(256)},
            "special_tokens": {},
        }
        self._classes = np.zeros(len(code_points), np.uint8)
        for class_id, pattern in _CLASS_PATTERNS.items():
            members = bytes(
                Encoding("class", pat_str=pattern, **byte_vocab).encode_ordinary(
                    all_chars
                )
            )
            self._classes[
                np.frombuffer(members.decode().encode("utf-32-le"), "<u4")
            ] = class_id

    def starts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token in concatenated UTF-8 texts.

        A text may begin or end mid-character, in which case that character's class is arbitrary.
        """
        size = len(data)
        values = np.frombuffer(data + bytes(4), np.uint8)
        classes = self._byte_classes(values)
        is_text_start = np.zeros(len(values), bool)
        is_text_start[offsets] = True

        starts = is_text_start.copy()
        starts[1:] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. A space attaches to the next pre-token.
        is_space = classes == _SPACE
        last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:])
        starts[last_space + 1] = values[last_space] != ord(" ")
        for _ in range(2):
            last_space -= (values[last_space] >> 6 == 0b10) & ~is_text_start[last_space]
        starts[last_space] = True

        apostrophes = np.flatnonzero(starts & (values == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, value in enumerate(suffix, 1):
                matches = matches[
                    (values[matches + i] == value) & ~is_text_start[matches + i]
                ]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True
        return starts[:size]

    def _byte_classes(self, values: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = self._classes[:256].take(values)
        lead_idx = np.flatnonzero(values >= 0xC0)
        lengths = 2 + (values[lead_idx] >= 0xE0) + (values[lead_idx] >= 0xF0)
        codes = values[lead_idx] & (0x7F >> lengths)
        for offset in (1, 2, 3):
            codes = np.where(
                offset < lengths, codes << 6 | values[lead_idx + offset] & 0x3F, codes
            )
        classes[lead_idx] = self._classes.take(codes, mode="clip")
        for _ in range(3):
            lead_idx = lead_idx[values[lead_idx + 1] >> 6 == 0b10] + 1
            classes[lead_idx] = classes[lead_idx - 1]
        return classes
