"""Encode string ids as binary to reduce shuffle size.

Ids make up most of an order or line row, and the fast shuffle codec cannot compress random hex
digits. UUIDs are packed into 16 bytes and other ids get a marker prefix. The encoding is lossless.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.operators.joins import fits_broadcast

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# The 1-based byte offset and length of each UUID group.
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
# One byte longer than a packed UUID, so the two encodings can be distinguished by length.
_MARKER_BYTES = 17


def shuffle_packed(
    df: DataFrame,
    shuffle: Callable[[DataFrame], DataFrame],
    id_columns: Collection[str] = (),
) -> DataFrame:
    """Apply ``shuffle`` with ids packed. It may test them for equality but not parse or drop them.

    Args:
        id_columns: the string columns to pack. Defaults to ``id`` and those ending in ``_id``.
    """
    id_columns = id_columns or _id_columns(df)
    return _unpack_ids(shuffle(_pack_ids(df, id_columns)), id_columns)


def join_packed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``left.join(right, on, how)``, packing ids unless ``right`` will be broadcast.

    An id used as a join key must be a string on both sides or on neither.
    """
    if fits_broadcast(right):
        return left.join(right, list(on), how)
    left_ids = _id_columns(left)
    right_ids = _id_columns(right)
    joined = _pack_ids(left, left_ids).join(_pack_ids(right, right_ids), list(on), how)
    return _unpack_ids(
        joined, [name for name in joined.columns if name in left_ids + right_ids]
    )


def _id_columns(df: DataFrame) -> list[str]:
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return [name for name in string_columns if name == "id" or name.endswith("_id")]


def _pack_ids(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    def build_pack_expr(name: str) -> str:
        prefixed = f"concat(X'{'00' * _MARKER_BYTES}', binary({name}))"
        return f"if({name} RLIKE r'{_UUID_PATTERN}', unhex(replace({name}, '-')), {prefixed})"

    return df.withColumns(
        {name: F.expr(build_pack_expr(f"`{name}`")) for name in id_columns}
    )


def _unpack_ids(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    def build_unpack_expr(name: str) -> str:
        groups = ", '-', ".join(
            f"hex(substr({name}, {start}, {size}))" for start, size in _UUID_GROUPS
        )
        unprefixed = f"string(substr({name}, {_MARKER_BYTES + 1}))"
        return f"if(length({name}) < {_MARKER_BYTES}, lower(concat({groups})), {unprefixed})"

    return df.withColumns(
        {name: F.expr(build_unpack_expr(f"`{name}`")) for name in id_columns}
    )
