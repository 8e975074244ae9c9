"""Deterministic surrogate keys that are stable across retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *key_cols: Column) -> Column:
    """Generate a name-based (version 3) UUID from ``namespace`` and ``key_cols``.

    A random UUID would change on task retry and leave dangling references. This one depends only
    on its arguments. All key columns must be non-null. Each value is length-prefixed so that
    distinct keys never share an encoding.
    """
    parts = [F.lit(namespace)]
    for key_col in key_cols:
        key_str = key_col.cast("string")
        parts += [F.length(key_str), key_str]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")


def numbered_uuid(base_uuid: Column | str, number: Column | str) -> Column:
    """Replace the last eight hex digits of ``base_uuid`` with a non-negative integer.

    For UUIDs with the same base, lexicographic order matches the order of their numbers.
    """
    return F.concat(
        F.substring(base_uuid, 1, 28), F.lpad(F.lower(F.hex(number)), 8, "0")
    )


def extract_uuid_number(uuid: Column | str) -> Column:
    """Extract the number that ``numbered_uuid`` encoded in a UUID."""
    return F.conv(F.substring(uuid, 29, 8), 16, 10).cast("int")
