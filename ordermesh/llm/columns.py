"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add a struct's fields to ``rows`` as columns, replacing any columns with the same names.

    The struct is evaluated once per row because Spark does not copy generators into later filters.
    """
    fields = F.inline(F.array(result))
    new_cols = {name.lower() for name in rows.select(fields).columns}
    other_cols = [
        f"`{name.replace('`', '``')}`"
        for name in rows.columns
        if name.lower() not in new_cols
    ]
    return rows.select(*other_cols, fields)


def unpack_row(rows: DataFrame, **fields: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing the given ``fields``.

    The fields are set first so that their expressions cannot resolve to the expanded columns.
    """
    row = F.col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build a large array as a single literal in the query plan rather than one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def text_key_columns() -> list[Column]:
    """Return ``doc_id`` and a ``content`` hash of the text to distinguish rows with the same id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("content"),
    ]
