"""Finding orders and lines by key in a store kept by date range, without scanning it.

The store is sorted by date, and has an index of days and Bloom filters for order, customer and
product, which every load writes along with its rows. A look-up hands its keys and their days to the
scans, so they skip what cannot match.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe, union_all
from ordermesh.functions.names import name_key
from ordermesh.functions.numbers import round_to_cents
from ordermesh.operators.joins import prefilter_unless_broadcast
from ordermesh.operators.layout.clustering import MAX_LOOKUP_VALUES, isin_with_pruning
from ordermesh.operators.layout.date_partitions import PartitionedOrders
from ordermesh.operators.orders.dated_store import NAME_KEY, DatedStore
from ordermesh.operators.packing import join_packed, shuffle_packed
from ordermesh.sources.scratch import Scratch

# Maximum number of keys to push down to a scan. More keys would match most row groups anyway.
MAX_LISTED_KEYS = 1_000

KINDS = ("order", "customer", "day", "product")


class LookupResult(NamedTuple):
    """The result of a lookup. All three DataFrames include each row's ``lookup_key``.

    Attributes:
        keys: the distinct requested keys.
        orders: ``order_id`` and ``order_date`` of the matching orders.
        lines: the matching order lines, as stored.
    """

    keys: DataFrame
    orders: DataFrame
    lines: DataFrame

    def summary(self) -> DataFrame:
        """Return counts, last order date and totals rounded to cents per key, matched or not."""
        dfs = [
            self.keys,
            self.orders.select("lookup_key", "order_id", "order_date"),
            self.lines.selectExpr("lookup_key", "true AS is_line", "sales", "profit"),
        ]
        return (
            union_all(dfs, fill_missing=True)
            .groupBy("lookup_key")
            .agg(
                F.count("order_id").alias("orders"),
                F.count("is_line").alias("lines"),
                F.max("order_date").alias("last_order_date"),
                round_to_cents(F.sum("sales")).alias("total_sales"),
                round_to_cents(F.sum("profit")).alias("total_profit"),
            )
        )


def look_up(
    store: DatedStore, kind: str, keys: DataFrame | Collection[str], scratch: Scratch
) -> LookupResult:
    """Look up live and archived orders and lines by one or more keys. Null keys are ignored.

    Args:
        kind: ``order`` and ``customer`` take ids, and ``day`` takes yyyy-MM-dd dates. These return
            the matching orders, with or without lines, and all their lines. ``product`` takes
            names, reports them lowercased without trailing spaces, and returns only those
            products' lines and the orders containing them.
        keys: a collection of strings, or a single-column DataFrame with any number of keys.
    """
    if kind not in KINDS:
        raise ValueError(f"look-ups are by {', '.join(KINDS)}, not by {kind!r}")
    if not isinstance(keys, DataFrame):
        keys = literal_dataframe(scratch.spark, zip(keys), "lookup_key string")
    key = F.col("lookup_key").cast("string")
    normalized_keys = keys.toDF("lookup_key").select(
        name_key(key) if kind == "product" else key
    )
    distinct_keys = scratch.keep(normalized_keys.toDF("lookup_key").dropna().distinct())
    orders = store.ranges.orders()
    lines = store.ranges.lines()

    def with_join_key(column: str, value: Column = key) -> DataFrame:
        return distinct_keys.withColumn(column, value)

    def select_headers(df: DataFrame, id_column: str = "id") -> DataFrame:
        return df.select("lookup_key", F.col(id_column).alias("order_id"), "order_date")

    if kind == "product":
        products = _fetch(store.warehouse["products"], with_join_key(NAME_KEY))
        product_ids = scratch.keep(
            products.selectExpr("lookup_key", "id AS product_id")
        )
        matched_lines = _fetch(lines, product_ids, store.ranges)
        # Many products may match most stored lines, which are cheaper to reread than materialize.
        if product_ids.count() <= MAX_LISTED_KEYS:
            matched_lines = scratch.keep(matched_lines)
        return LookupResult(
            distinct_keys,
            shuffle_packed(
                select_headers(matched_lines, "order_id"), lambda df: df.distinct()
            ),
            matched_lines,
        )
    if kind == "day":
        days = store.ranges.with_range(
            with_join_key("order_date", key.try_cast("date"))
        )
        days = days.filter(F.col("order_date").cast("string") == key)
        return LookupResult(
            distinct_keys, select_headers(_fetch(orders, days)), _fetch(lines, days)
        )
    lookup_keys = with_join_key("id" if kind == "order" else "customer_id")
    matched_orders = scratch.keep(
        select_headers(_fetch(orders, lookup_keys, store.ranges))
    )
    return LookupResult(
        distinct_keys,
        matched_orders,
        _fetch(lines, store.ranges.with_range(matched_orders)),
    )


def _fetch(
    stored: DataFrame, lookup_keys: DataFrame, ranges: PartitionedOrders | None = None
) -> DataFrame:
    """Join on all ``lookup_keys`` columns except ``lookup_key``, pruning the scan where possible.

    Args:
        ranges: the date partitions holding ``stored``, if their index covers the join columns.
    """
    join_columns = [column for column in lookup_keys.columns if column != "lookup_key"]
    key_rows = lookup_keys.select(*join_columns).take(MAX_LISTED_KEYS + 1)
    if len(key_rows) > MAX_LISTED_KEYS:
        return join_packed(
            prefilter_unless_broadcast(stored, lookup_keys, join_columns),
            lookup_keys,
            join_columns,
        )
    for column in join_columns:
        values = {row[column] for row in key_rows}
        stored = stored.filter(isin_with_pruning(column, values))
        if (
            ranges
            and (days := ranges.index.days_of(column, values, MAX_LOOKUP_VALUES))
            is not None
        ):
            stored = ranges.on_days(stored, days)
    return stored.join(F.broadcast(lookup_keys), join_columns)
