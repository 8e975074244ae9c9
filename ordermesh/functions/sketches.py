"""Approximate distinct counts using mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch with 2^13 registers has a standard error of about 1.1%.
_PRECISION = 13


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate values into a sketch whose size is bounded regardless of cardinality."""
    return F.hll_sketch_agg(values, _PRECISION)


def merged_estimate(sketches: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
