"""A rank-based byte-level BPE vocabulary that encodes pre-tokens in batches."""

import base64
import os
from collections.abc import Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermesh.llm import arrays
from ordermesh.llm.pretokens import PreTokenizer

# A Unicode noncharacter that delimits pre-tokens when many are encoded in one call.
_SEPARATOR = "\uffff"


class Ranks:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority.

    Attributes:
        tokens: the bytes of each token id; empty for unused ids.

    Raises:
        ValueError: if any single byte has no token, since some texts could not be encoded.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pre_tokenizer: PreTokenizer | None = None
    ) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self.splitter = pre_tokenizer or PreTokenizer()
        self._ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = [
            id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)
        ]
        self._lengths = np.array([len(token) for token in self.tokens])
        self._mergers = {}

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Read a ``.tiktoken`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def encode(
        self, data: bytes, offsets: np.ndarray, starts: np.ndarray
    ) -> pa.ListArray:
        """Encode concatenated texts to token ids, given a byte mask of their pre-token starts."""
        splits = np.append(np.flatnonzero(starts), len(data))
        buffers = map(pa.py_buffer, (splits, data))
        pretokens = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ).dictionary_encode()
        ids = self._merge_each(pretokens.dictionary).take(pretokens.indices)
        return arrays.list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(splits, offsets)]
        )

    def _merge_each(self, pretokens: pa.Array) -> pa.ListArray:
        texts = pretokens.to_numpy(zero_copy_only=False).tolist()
        joined = _SEPARATOR.join(texts)
        if joined.count(_SEPARATOR) < max(len(texts), 1):
            ids = self._merge(joined, f"[^{_SEPARATOR}]+")
        else:
            ids = np.concatenate([self._merge(text, "(?s).+") for text in texts])
        byte_offsets = arrays.lengths_to_bounds(pc.binary_length(pretokens).to_numpy())
        token_offsets = np.searchsorted(
            arrays.lengths_to_bounds(self._lengths[ids]), byte_offsets
        )
        return arrays.list_array(ids.astype(np.int32), token_offsets)

    def _merge(self, text: str, pattern: str) -> np.ndarray:
        """Apply BPE merges to each match of ``pattern`` independently and return the token ids."""
        if pattern not in self._mergers:
            from tiktoken import Encoding

            self._mergers[pattern] = Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return np.array(self._mergers[pattern].encode_ordinary(text), np.int64)
