"""Plans for validating and enforcing the order model's constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe
from ordermesh.model.orders import TABLES
from ordermesh.operators.orders import constraints, staging
from ordermesh.sources.inputs import read_dataset, read_order_tables
from ordermesh.sources.order_store import create_store_from_input


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return NOT NULL violations in the staged rows."""
    violations = constraints.missing_values(_read_staged_rows(spark, folder))
    return violations.select("seq", "column_name", "table_name")


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged string values that exceed their column's maximum length."""
    violations = constraints.overlong_values(_read_staged_rows(spark, folder))
    return violations.select("seq", "column_name", "table_name", "actual_length")


def check_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged order lines that violate the quantity or discount check constraint."""
    violations = constraints.out_of_range_values(_read_staged_rows(spark, folder))
    return violations.select("seq", "rule", "id", "bad_value")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return ids that would be null or duplicated if the staged rows were appended unvalidated."""
    return constraints.key_violations(
        _read_staged_rows(spark, folder), read_order_tables(spark, folder)
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return product names that would be duplicated if staged rows were appended unvalidated."""
    tables = read_order_tables(spark, folder)
    return constraints.repeated_product_names(_read_staged_rows(spark, folder), tables)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key violations in the staged rows across all eleven relationships."""
    tables = read_order_tables(spark, folder)
    return constraints.dangling_references(
        _read_staged_rows(spark, folder), tables
    ).selectExpr(
        "seq",
        "column_name",
        "child_table AS table_name",
        "table_name AS parent_table",
        "id AS missing_id",
    )


def check_nonempty_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests and stored orders that have no items."""
    requests = read_dataset(spark, folder, "order_requests")
    return constraints.empty_orders(requests, read_order_tables(spark, folder))


def audit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored tables against every constraint and count violations per table."""
    violations = constraints.audit(read_order_tables(spark, folder))
    counts = violations.groupBy("table_name").agg(F.count("*").alias("violations"))
    table_names = literal_dataframe(
        spark, [(table,) for table in TABLES], "table_name string"
    )
    return table_names.join(counts, "table_name", "left").fillna({"violations": 0})


def append_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged rows with all constraints enforced and return each row's outcome."""
    store = create_store_from_input(spark, folder)
    staging.append_staged(
        store, "staged", read_dataset(spark, folder, "staged_rows", verify=True)
    )
    return store[staging.OUTCOMES]


def _read_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "staged_rows")
