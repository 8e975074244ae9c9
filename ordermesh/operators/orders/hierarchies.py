"""Rename and flatten dimension tables so they can be joined to fact tables by column name."""

from pyspark.sql import DataFrame

from ordermesh.model.orders import ENTITIES, TABLES, Tables


def entity(tables: Tables, table: str) -> DataFrame:
    """Return a dimension with ``id`` and ``name`` prefixed, e.g. ``city_id`` and ``city_name``."""
    prefix = ENTITIES[table]
    return tables[table].withColumnsRenamed(
        {"id": f"{prefix}_id", "name": f"{prefix}_name"}
    )


def hierarchy(tables: Tables, table: str, up_to: str | None = None) -> DataFrame:
    """Join a dimension to all of its ancestors, or to those up to and including ``up_to``.

    Flattening the dimension first lets a fact table be joined once rather than once per level.
    Orphaned rows are kept with null ancestor columns, so a missing parent drops no fact rows.
    """
    df = entity(tables, table)
    parent_column = TABLES[table].parent_column
    if parent_column is None or table == up_to:
        return df
    ancestors = hierarchy(tables, TABLES[table].references[parent_column], up_to)
    return df.join(ancestors, parent_column, "left")


def orders_of(tables: Tables) -> DataFrame:
    """Return the orders with ``id`` renamed to ``order_id``."""
    return tables["orders"].withColumnRenamed("id", "order_id")


def lines_of(tables: Tables) -> DataFrame:
    """Return the order lines with ``id`` renamed to ``line_id``."""
    return tables["order_products"].withColumnRenamed("id", "line_id")
