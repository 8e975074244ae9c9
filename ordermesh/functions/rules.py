"""Building blocks for validation rules. A null condition is treated as not met."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none match."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def translate(column: str, values: Mapping[str, str]) -> Column:
    """Look up ``column`` in the ``values`` mapping, returning null for missing keys."""
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col(column)
    ]
