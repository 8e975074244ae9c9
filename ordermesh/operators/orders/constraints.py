"""Constraint checks that list violations of the order model, since Parquet enforces none.

Every check takes rows in the staging schema (``model.orders.STAGED_SCHEMA``) and covers all twelve
tables in a single pass. ``audit`` runs the same checks on stored tables.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe, empty_dataframe, union_all
from ordermesh.functions.names import name_key
from ordermesh.functions.rules import any_of
from ordermesh.model.orders import (
    MAX_DISCOUNT,
    MIN_QUANTITY,
    STAGED_SCHEMA,
    TABLES,
    TEXT_WIDTH,
    Tables,
)
from ordermesh.operators.joins import find_new_rows, join_aggregate, find_existing_keys
from ordermesh.operators.orders.hierarchies import orders_of
from ordermesh.operators.orders.requests import item_count

ROW_KEY = ["table_name", "id"]


def null_rules() -> dict[str, Column]:
    """Return a NOT NULL violation condition per staged column, for the tables that require it."""
    tables_by_column: dict[str, list[str]] = {}
    for table in TABLES.values():
        for column in table.required:
            tables_by_column.setdefault(table.shared_name(column), []).append(
                table.name
            )
    return {
        column: _targets(tables) & F.isnull(column)
        for column, tables in tables_by_column.items()
    }


def length_rules() -> dict[str, Column]:
    """Return a max-length violation condition per text column, for the tables that have it."""
    return {
        column: _targets(
            name for name, table in TABLES.items() if column in table.columns
        )
        & (F.length(column) > TEXT_WIDTH)
        for column in ("name", "postal_code")
    }


def range_rules() -> dict[str, Column]:
    """Return an out-of-range condition per bounded order line measure. Nulls pass."""
    is_line = _targets(["order_products"])
    return {
        "quantity": is_line & (F.col("quantity") < MIN_QUANTITY),
        "discount": is_line & (F.col("discount") > MAX_DISCOUNT),
    }


def row_validation_rules() -> dict[str, Column]:
    """Return the row-level violation conditions, most severe first."""
    return {
        "missing_value": any_of(null_rules().values()),
        "too_long": any_of(length_rules().values()),
        "bad_value": any_of(range_rules().values()),
    }


def missing_values(staged: DataFrame) -> DataFrame:
    """Return each staged row once per null required column, identified by ``column_name``."""
    return _explode_violations(staged, null_rules(), "column_name")


def overlong_values(staged: DataFrame) -> DataFrame:
    """Return staged rows once per length violation, with ``column_name`` and ``actual_length``."""
    rules = length_rules()
    violations = _explode_violations(staged, rules, "column_name")
    return violations.withColumn(
        "actual_length", F.length(_value_by_column_name("column_name", rules))
    )


def out_of_range_values(staged: DataFrame) -> DataFrame:
    """Return staged lines once per violated ``rule``, with the offending ``bad_value``."""
    rules = range_rules()
    violations = _explode_violations(staged, rules, "rule")
    return violations.withColumn(
        "bad_value", _value_by_column_name("rule", rules).cast("double")
    )


def key_violations(staged: DataFrame, tables: Tables) -> DataFrame:
    """Return the ids that would be null or duplicated in a table after appending ``staged``."""
    existing_keys = find_existing_keys(staged, stored_ids(tables), ROW_KEY)
    combined_keys = staged.select(*ROW_KEY, "seq").unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        combined_keys.groupBy(*ROW_KEY)
        .agg(
            F.when(F.isnull("id"), "null").otherwise("repeated").alias("problem"),
            F.count_if(F.isnull("seq")).alias("stored_count"),
            F.count("seq").alias("staged_count"),
            F.min("seq").alias("first_seq"),
        )
        .filter(F.isnull("id") | (F.col("stored_count") + F.col("staged_count") > 1))
    )


def repeated_product_names(staged: DataFrame, tables: Tables) -> DataFrame:
    """The product names that would occur more than once after appending ``staged``."""

    def select_name_keys(products: DataFrame, is_stored: bool) -> DataFrame:
        return products.select(
            name_key("name").alias("name_key"), "id", F.lit(is_stored).alias("stored")
        )

    staged_products = staged.filter(_targets(["products"]) & F.col("name").isNotNull())
    return (
        select_name_keys(tables["products"], is_stored=True)
        .unionByName(select_name_keys(staged_products, is_stored=False))
        .groupBy("name_key", "id")
        .agg(F.count("*").alias("row_count"), F.max("stored").alias("stored"))
        .groupBy("name_key")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("id").alias("distinct_ids"),
            F.min(F.when(F.col("stored"), F.col("id"))).alias("stored_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def references(staged: DataFrame) -> DataFrame:
    """Return one row per non-null foreign key in the staged rows.

    ``seq``, ``child_table``, ``child_id`` and ``column_name`` identify the referencing row and
    column; ``table_name`` and ``id`` identify the referenced row.
    """
    relationships = [
        (table.name, table.shared_name(column), parent)
        for table in TABLES.values()
        for column, parent in table.references.items()
    ]
    parent_lookup = literal_dataframe(
        staged.sparkSession,
        relationships,
        "child_table string, column_name string, table_name string",
    )
    children = staged.withColumnsRenamed(
        {"table_name": "child_table", "id": "child_id"}
    )
    fk_columns = sorted({column for _, column, _ in relationships})
    return (
        children.unpivot(
            ["seq", "child_table", "child_id"], fk_columns, "column_name", "id"
        )
        .filter(F.col("id").isNotNull())
        .join(F.broadcast(parent_lookup), ["child_table", "column_name"])
    )


def find_unresolved_references(staged: DataFrame, tables: Tables) -> DataFrame:
    """Return the ``references`` that match no stored row."""
    parent_tables = {
        parent for table in TABLES.values() for parent in table.references.values()
    }
    return find_new_rows(
        references(staged), stored_ids(tables, sorted(parent_tables)), ROW_KEY
    )


def dangling_references(staged: DataFrame, tables: Tables) -> DataFrame:
    """Return the ``references`` that match neither a stored nor a staged row."""
    staged_keys = (
        staged.filter(~_targets(["order_products"])).select(*ROW_KEY).distinct()
    )
    return join_aggregate(
        find_unresolved_references(staged, tables), staged_keys, ROW_KEY, "left_anti"
    )


def empty_orders(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return requests without items and stored orders without lines, labeled by ``origin``."""
    orders_with_lines = tables["order_products"].select("order_id").distinct()
    empty_requests = requests.filter(item_count() == 0).select(
        F.lit("request").alias("origin"), "seq", "order_id"
    )
    empty_stored_orders = (
        orders_of(tables)
        .join(orders_with_lines, "order_id", "left_anti")
        .select(F.lit("store").alias("origin"), "order_id")
    )
    return empty_requests.unionByName(empty_stored_orders, allowMissingColumns=True)


def audit(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``rule`` and row ``id`` per violation in the twelve stored tables.

    The result is empty for a valid store. A duplicate id or product name is reported once.
    """
    rows = _as_staged(tables)
    duplicate_ids = rows.groupBy(*ROW_KEY).count().filter(F.col("count") > 1)
    duplicate_names = repeated_product_names(rows.limit(0), tables)
    orphans = find_unresolved_references(rows, tables)
    violations = [
        _explode_violations(rows, row_validation_rules(), "rule").select(
            "table_name", "rule", "id"
        ),
        orphans.selectExpr("child_table", "'orphan'", "child_id"),
        duplicate_ids.selectExpr("table_name", "'duplicate_id'", "id"),
        duplicate_names.selectExpr("'products'", "'duplicate_name'", "stored_id"),
    ]
    return union_all(df.toDF("table_name", "rule", "id") for df in violations)


def stored_ids(tables: Tables, table_names: Iterable[str] = tuple(TABLES)) -> DataFrame:
    """Return ``table_name`` and ``id`` for every row of the given tables."""
    return union_all(
        tables[name].select(F.lit(name).alias("table_name"), "id")
        for name in table_names
    )


def _as_staged(tables: Tables) -> DataFrame:
    renamed_tables = [
        tables[name]
        .toDF(*map(table.shared_name, tables[name].columns))
        .withColumn("table_name", F.lit(name))
        for name, table in TABLES.items()
    ]
    empty_staged = empty_dataframe(tables["orders"].sparkSession, STAGED_SCHEMA)
    return union_all([empty_staged, *renamed_tables], fill_missing=True)


def _targets(tables: Iterable[str]) -> Column:
    return F.col("table_name").isin(list(tables))


def _explode_violations(
    df: DataFrame, rules: Mapping[str, Column], output_column: str
) -> DataFrame:
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.filter(any_of(rules.values())).withColumn(
        output_column, F.explode(F.array_compact(violated_rules))
    )


def _value_by_column_name(column: str, candidates: Iterable[str]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == name, F.col(name)) for name in candidates)
    )
