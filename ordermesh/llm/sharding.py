"""A reproducible shuffle of a corpus into shards whose row counts differ by at most one.

Each row gets a global row number, which a keyed permutation maps to its position in the shuffle.
Shard and slot are derived by division, so a data loader can map any row to its slot, and any slot
to its row, from the row count and the seed alone.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.arrays import mix64
from ordermesh.llm.columns import unpack_row
from ordermesh.operators.numbering import number_rows
from ordermesh.sources.scratch import Scratch

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of 0 to ``size`` - 1 that needs no lookup table.

    A Feistel network permutes the range up to the next power of four. Cycle walking re-encrypts
    out-of-range values until they are below ``size``, which takes under four iterations on average
    (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._encipher)

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers. A position is ``slot * shards + shard``."""
        return self._walk(positions, self._decipher)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if np.any((values < 0) | (values >= self.size)):
            raise ValueError(f"only 0 to {self.size - 1} are permuted")
        values = values.astype(np.uint64)
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys:
            left, right = right, left ^ mix64(right ^ key) % self._half
        return left * self._half + right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys[::-1]:
            left, right = right ^ mix64(left ^ key) % self._half, left
        return left * self._half + right

    @property
    def _half(self) -> int:
        return 1 << ((self.size - 1).bit_length() + 1) // 2

    @property
    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    scratch: Scratch,
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Rows are numbered by ``key_col``, nulls first, with a content hash as the tiebreaker, so the
    result does not depend on how the input is ordered or partitioned. Duplicate rows each get a
    slot. The other columns may hold any values. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.col(key_col).alias("key"),
        F.xxhash64(F.struct("*").cast("string")).alias("content"),
        # Identical rows are interchangeable, so let them span range partitions to avoid skew.
        F.spark_partition_id().alias("origin"),
    )
    numbered_df = number_rows(keyed_df, ["key", "content", "origin"], "number", scratch)
    permutation = FeistelPermutation(numbered_df.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    return unpack_row(
        numbered_df.withColumn("position", permute(F.col("number") - 1)),
        shard=F.expr(f"int(position % {n_shards})"),
        slot=F.expr(f"position DIV {n_shards}"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
