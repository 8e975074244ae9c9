"""Builders for small inputs. All names and figures here are made up for the tests."""

import datetime as dt
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermesh.sources.inputs import DATASETS

DAY = dt.date(2025, 10, 12)
NOON = dt.datetime(2025, 10, 12, 12, tzinfo=dt.UTC)


def uid(label: object) -> str:
    """Return a deterministic UUID for a human-readable label."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(label)))


def write_folder(folder: Path, datasets: dict[str, list[dict]]) -> str:
    for name, schema in DATASETS.items():
        pq.write_table(
            _to_arrow_table(datasets.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_folder(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in DATASETS
    }


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def item(**changes: object) -> dict:
    """Build a valid order item for the product in the minimal store."""
    return {
        "category_name": "Garden",
        "sub_category_name": "Tools",
        "product_name": "Rake",
        "quantity": 1,
        "discount": 0.0,
        "sales": 10.0,
        "profit": 2.0,
        "shipping_cost": 1.0,
    } | changes


def request(seq: int, **changes: object) -> dict:
    """Build a valid order request for the customer and city in the minimal store."""
    return {
        "seq": seq,
        "received_at": NOON,
        "order_id": None,
        "order_date": DAY,
        "ship_date": None,
        "ship_mode_name": "Post",
        "customer_id": uid("Ada"),
        "customer_name": "Ada",
        "segment_name": "Consumer",
        "market_name": "North",
        "country_name": "Velmoria",
        "state_name": "Upland",
        "city_name": "Brook",
        "postal_code": "100",
        "items": [item()],
    } | changes


def lookup(
    table: str, name: str, parent: str | None = None, label: str | None = None
) -> dict:
    parent_id = uid(parent) if parent else None
    return {
        "id": uid(label or name),
        "table_name": table,
        "name": name,
        "parent_id": parent_id,
    }


def order(label: object, day: dt.date = DAY, **changes: object) -> dict:
    return {
        "id": uid(label),
        "order_date": day,
        "ship_date": None,
        "ship_mode_id": uid("Post"),
        "customer_id": uid("Ada"),
        "city_id": uid("Brook"),
    } | changes


def line(label: object, order_label: object, **changes: object) -> dict:
    return {
        "id": uid(label),
        "order_id": uid(order_label),
        "product_id": uid("Rake"),
        "quantity": 1,
        "sales": 10.0,
        "discount": 0.0,
        "profit": 2.0,
        "shipping_cost": 1.0,
    } | changes


def make_minimal_store() -> dict[str, list[dict]]:
    """Build the datasets for a store with one row in each of its twelve tables."""
    return {
        "order_lookups": [
            lookup("markets", "North"),
            lookup("countries", "Velmoria", "North"),
            lookup("states", "Upland", "Velmoria"),
            lookup("segments", "Consumer"),
            lookup("ship_modes", "Post"),
            lookup("categories", "Garden"),
            lookup("sub_categories", "Tools", "Garden"),
        ],
        "cities": [
            {
                "id": uid("Brook"),
                "name": "Brook",
                "state_id": uid("Upland"),
                "postal_code": "100",
            }
        ],
        "customers": [{"id": uid("Ada"), "name": "Ada", "segment_id": uid("Consumer")}],
        "products": [
            {"id": uid("Rake"), "name": "Rake", "sub_category_id": uid("Tools")}
        ],
        "order_headers": [order("stored order")],
        "order_products": [line("stored line", "stored order")],
    }


def nodes(label: str, *ids: int, **properties: object) -> list[dict]:
    return [{"node_id": node_id, "label": label, **properties} for node_id in ids]


def edges(rel_type: str | None, *pairs: tuple, **properties: object) -> list[dict]:
    return [
        {"src": src, "dst": dst, "rel_type": rel_type, **properties}
        for src, dst in pairs
    ]
