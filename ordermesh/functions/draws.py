"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a retried task produces
the same values.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Draw uniformly from [0, 1). Draws with a different seed, salt or key are independent."""
    hashed = F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)
    return (
        F.shiftrightunsigned(hashed, 64 - _DOUBLE_PRECISION_BITS)
        / 2.0**_DOUBLE_PRECISION_BITS
    )


def integer_between(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer between ``low`` and ``high``, inclusive."""
    return F.floor(draw * (high - low + 1)) + low


def date_between(draw: Column, first: dt.date, last: dt.date) -> Column:
    """Map a uniform draw to a date between ``first`` and ``last``, inclusive."""
    return F.date_add(
        F.lit(first), integer_between(draw, 0, (last - first).days).cast("int")
    )


def choice(draw: Column, values: Sequence[object]) -> Column:
    """Map a uniform draw to one of ``values``."""
    return F.get(
        F.lit(list(values)), integer_between(draw, 0, len(values) - 1).cast("int")
    )
