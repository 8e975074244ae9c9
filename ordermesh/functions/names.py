"""Name normalization and matching for the order tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Normalize a name for matching by lowercasing it and trimming trailing spaces.

    Accents, leading spaces, inner spaces and other whitespace remain significant.
    """
    return F.lower(F.rtrim(name))


def name_matches(name: Column | str, target: str) -> Column:
    """Check whether a name column equals ``target`` after normalizing both."""
    return name_key(name) == name_key(F.lit(target))
