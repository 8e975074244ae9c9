"""The twelve tables of the order model and its two input schemas: requests and staged rows.

::

    markets <- countries <- states <- cities <-+
                      segments <- customers <--+-- orders <--+
                                 ship_modes <--+             +-- order_products
                  categories <- sub_categories <- products <-+
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Model tables by name: a dict of DataFrames, an input folder or a warehouse.
Tables = Mapping[str, DataFrame]

# Constraints on stored values. Widths are in code points; the discount is a percentage.
TEXT_WIDTH = 100
MIN_QUANTITY = 0
MAX_DISCOUNT = 90

# Maximum lengths of the two request fields whose limits differ from TEXT_WIDTH.
REQUEST_POSTAL_CODE_WIDTH = 20
REQUEST_CUSTOMER_NAME_WIDTH = 200


@dataclass(frozen=True)
class Table:
    """A model table with primary key ``id``. ``references`` maps foreign keys to parent tables."""

    name: str
    schema: StructType
    references: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def parent_column(self) -> str | None:
        """The foreign key column if there is exactly one; named ``parent_id`` in shared tables."""
        return next(iter(self.references)) if len(self.references) == 1 else None

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting at this table."""
        return max(
            (TABLES[parent].depth + 1 for parent in self.references.values()), default=0
        )

    def shared_name(self, column: str) -> str:
        """Return the name of ``column`` in a shared table that combines several model tables."""
        return "parent_id" if column == self.parent_column else column

    def rows_in(self, shared_df: DataFrame) -> DataFrame:
        """Filter a shared table by ``table_name`` and restore this table's column names."""
        columns = [f"{self.shared_name(column)} AS {column}" for column in self.columns]
        return shared_df.filter(shared_df["table_name"] == self.name).selectExpr(
            *columns
        )


def _dimension_table(name: str, *nullable_columns: str, **references: str) -> Table:
    schema = StructType()
    for column in ("id", "name", *references, *nullable_columns):
        schema.add(column, StringType(), nullable=column in nullable_columns)
    return Table(name, schema, references)


_ORDERS = Table(
    "orders",
    StructType()
    .add("id", StringType(), nullable=False)
    .add("order_date", DateType(), nullable=False)
    .add("ship_date", DateType())
    .add("ship_mode_id", StringType(), nullable=False)
    .add("customer_id", StringType(), nullable=False)
    .add("city_id", StringType(), nullable=False),
    {"ship_mode_id": "ship_modes", "customer_id": "customers", "city_id": "cities"},
)

_ORDER_PRODUCTS = Table(
    "order_products",
    StructType()
    .add("id", StringType(), nullable=False)
    .add("order_id", StringType(), nullable=False)
    .add("product_id", StringType(), nullable=False)
    .add("quantity", IntegerType(), nullable=False)
    .add("sales", DoubleType())
    .add("discount", DoubleType())
    .add("profit", DoubleType())
    .add("shipping_cost", DoubleType(), nullable=False),
    {"order_id": "orders", "product_id": "products"},
)

# In dependency order: parent tables come before the tables that reference them.
TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        _dimension_table("markets"),
        _dimension_table("countries", market_id="markets"),
        _dimension_table("states", country_id="countries"),
        _dimension_table("cities", "postal_code", state_id="states"),
        _dimension_table("segments"),
        _dimension_table("customers", segment_id="segments"),
        _dimension_table("ship_modes"),
        _dimension_table("categories"),
        _dimension_table("sub_categories", category_id="categories"),
        _dimension_table("products", sub_category_id="sub_categories"),
        _ORDERS,
        _ORDER_PRODUCTS,
    )
}

# Entity name for each dimension table. Foreign keys to the table are named ``<entity>_id``,
# and its name column appears as ``<entity>_name`` in requests and reports.
ENTITIES = {
    "markets": "market",
    "countries": "country",
    "states": "state",
    "cities": "city",
    "segments": "segment",
    "customers": "customer",
    "ship_modes": "ship_mode",
    "categories": "category",
    "sub_categories": "sub_category",
    "products": "product",
}

ITEM_SCHEMA = (
    StructType()
    .add("category_name", StringType())
    .add("sub_category_name", StringType())
    .add("product_name", StringType())
    .add("quantity", IntegerType())
    .add("discount", DoubleType())
    .add("sales", DoubleType())
    .add("profit", DoubleType())
    .add("shipping_cost", DoubleType())
)

# A complete order denormalized into one row, with names instead of foreign keys.
NESTED_ORDER_SCHEMA = (
    StructType()
    .add("order_id", StringType())
    .add("order_date", DateType())
    .add("ship_date", DateType())
    .add("ship_mode_name", StringType())
    .add("customer_id", StringType())
    .add("customer_name", StringType())
    .add("segment_name", StringType())
    .add("market_name", StringType())
    .add("country_name", StringType())
    .add("state_name", StringType())
    .add("city_name", StringType())
    .add("postal_code", StringType())
    .add("items", ArrayType(ITEM_SCHEMA))
)

# A request to place an order. ``seq`` is unique within a batch and defines the request sequence.
REQUEST_SCHEMA = StructType(
    StructType().add("seq", LongType()).add("received_at", TimestampType()).fields
    + NESTED_ORDER_SCHEMA.fields
)

# A row staged for direct insertion into the model table given by ``table_name``.
STAGED_SCHEMA = (
    StructType()
    .add("seq", LongType())
    .add("table_name", StringType())
    .add("id", StringType())
    .add("name", StringType())
    .add("parent_id", StringType())
    .add("postal_code", StringType())
    .add("order_date", DateType())
    .add("ship_date", DateType())
    .add("ship_mode_id", StringType())
    .add("customer_id", StringType())
    .add("city_id", StringType())
    .add("order_id", StringType())
    .add("product_id", StringType())
    .add("quantity", IntegerType())
    .add("sales", DoubleType())
    .add("discount", DoubleType())
    .add("profit", DoubleType())
    .add("shipping_cost", DoubleType())
)
