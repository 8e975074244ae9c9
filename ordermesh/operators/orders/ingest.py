"""Load a batch of denormalized order requests into the twelve model tables."""

from collections import ChainMap
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.errors import ConstraintError
from ordermesh.functions.dates import Period, utc_month
from ordermesh.functions.keys import extract_uuid_number, numbered_uuid, stable_uuid
from ordermesh.model.orders import TABLES, Tables
from ordermesh.operators.orders import dimensions, serial, validation
from ordermesh.operators.orders.dimensions import PRODUCTS, SEGMENTS, SHIP_MODES
from ordermesh.operators.orders.hierarchies import orders_of
from ordermesh.operators.orders.requests import flatten_items, item_count
from ordermesh.session import run_concurrently
from ordermesh.sources.order_store import append_rows
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Warehouse

# Every request is recorded in one of these two tables. The first holds ``seq``, ``order_id`` and
# the number of ``lines``; the second holds the original request with its rejection ``reason``.
ACCEPTED = "accepted_requests"
REFUSED = "quarantine/requests"


@dataclass(frozen=True)
class IngestOptions:
    """Validation and dimension matching options for a batch.

    Attributes:
        scope_geography: treat places with the same name but different parents as distinct.
        serial: treat customers and products from earlier requests in the batch as known when
            validating later ones, as if the requests were loaded sequentially.
        strict: raise ``ConstraintError`` and load nothing if any request is rejected.
        known: the ``customers`` and ``products`` to validate requests against. Defaults to those
            currently in the store.
    """

    scope_geography: bool = False
    serial: bool = False
    strict: bool = False
    known: Tables | None = None


DEFAULT_OPTIONS = IngestOptions()


def ingest_requests(
    store: Warehouse,
    batch_id: str,
    requests: DataFrame,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> None:
    """Load valid requests and quarantine the rest in a single batch.

    Rejected requests add no rows to any model table. An already committed batch is skipped.
    """
    if batch_id in store.batches:
        return
    with Scratch(store.spark) as scratch:
        append_rows(
            store, batch_id, prepare_batch(store, batch_id, requests, scratch, options)
        )


def prepare_batch(
    tables: Tables,
    batch_id: str,
    requests: DataFrame,
    scratch: Scratch,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> dict[str, DataFrame]:
    """Return the rows that a batch appends to each table, without writing them to the store."""
    find_rejections = serial.serial_refusals if options.serial else validation.refusals
    reference_tables = tables if options.known is None else options.known
    validation_tables = ChainMap({"orders": tables["orders"]}, reference_tables)
    rejections = scratch.keep(find_rejections(requests, validation_tables, scratch))
    if options.strict and (first_rejection := rejections.orderBy("seq").first()):
        raise ConstraintError(
            f"request {first_rejection.seq} is refused: {first_rejection.reason}"
        )

    accepted = dimensions.with_generated_ids(
        requests.join(rejections, "seq", "left_anti"), batch_id
    )
    accepted_log = accepted.select("seq", "order_id", item_count().alias("lines"))
    audit_tables = {ACCEPTED: accepted_log, REFUSED: requests.join(rejections, "seq")}
    return normalize(accepted, tables, scratch, options.scope_geography) | audit_tables


def normalize(
    accepted: DataFrame, tables: Tables, scratch: Scratch, scope_geography: bool = False
) -> dict[str, DataFrame]:
    """Split valid requests, whose ids must be populated, into new rows for each model table.

    Headers and items share no tables, so their names are resolved concurrently.
    """
    header_tables, item_tables = run_concurrently(
        scratch.spark,
        [
            partial(_normalize_headers, accepted, tables, scratch, scope_geography),
            partial(_normalize_items, accepted, tables, scratch),
        ],
    )
    return header_tables | item_tables


def _normalize_headers(
    accepted: DataFrame, tables: Tables, scratch: Scratch, scope_geography: bool
) -> dict[str, DataFrame]:
    cities = dimensions.geography(scope_geography)
    resolved = dimensions.resolve_names(
        accepted, tables, [cities, SEGMENTS, SHIP_MODES], scratch
    )
    orders = resolved.attach_id(resolved.attach_id(accepted, SHIP_MODES), cities)
    return resolved.new_rows() | {
        "customers": dimensions.new_customers(accepted, tables, resolved).drop(
            "first_seq"
        ),
        "orders": orders.withColumnRenamed("order_id", "id").select(
            *TABLES["orders"].columns
        ),
    }


def _normalize_items(
    accepted: DataFrame, tables: Tables, scratch: Scratch
) -> dict[str, DataFrame]:
    resolved = dimensions.resolve_names(accepted, tables, [PRODUCTS], scratch)
    # An order's line ids sort by item position, so exports preserve the original item order.
    line_id = numbered_uuid(stable_uuid("line_id", F.col("order_id")), "position")
    lines = resolved.attach_id(flatten_items(accepted), PRODUCTS).withColumns(
        {"id": line_id, "discount": F.coalesce("discount", F.lit(0.0))}
    )
    return resolved.new_rows() | {
        "order_products": lines.select(*TABLES["order_products"].columns)
    }


def quarantine_requests(
    warehouse: Warehouse, batch_id: str, requests: DataFrame, tables: Tables
) -> None:
    """Quarantine the requests that fail validation, without loading the valid ones."""
    with Scratch(warehouse.spark) as scratch:
        rejected = requests.join(validation.refusals(requests, tables, scratch), "seq")
        append_rows(warehouse, batch_id, {REFUSED: rejected})


def monthly_batches(requests: DataFrame) -> dict[str, DataFrame]:
    """Split requests by the UTC month of ``received_at``, keyed by month start, oldest first."""
    months = requests.select(utc_month("received_at")).distinct().collect()
    return {
        month_start.isoformat(): requests.filter(
            Period.month_of(month_start).contains_instant("received_at")
        )
        for (month_start,) in sorted(months)
    }


def tables_for_batch(store: Warehouse, batch_id: str | None) -> Tables:
    """Return the tables with orders and lines limited to one batch, and ``seq`` added to orders.

    If ``batch_id`` is None, the orders from all loaded requests are included.
    """
    accepted_log = store.read(ACCEPTED, batch_id).withColumnRenamed("order_id", "id")
    facts = {
        "orders": store.read("orders", batch_id).join(accepted_log, "id"),
        "order_products": store.read("order_products", batch_id),
    }
    return ChainMap(facts, store)


def loaded_orders(store: Warehouse, batch_id: str | None = None) -> DataFrame:
    """Return the orders written by a batch, each with the ``seq`` of its request."""
    return orders_of(tables_for_batch(store, batch_id))


def loaded_lines(store: Warehouse, batch_id: str) -> DataFrame:
    """Return the lines written by a batch, each with the ``seq`` and ``position`` of its item."""
    lines = store.read("order_products", batch_id).withColumnRenamed("id", "line_id")
    accepted_log = store.read(ACCEPTED, batch_id)
    return lines.join(accepted_log, "order_id").withColumn(
        "position", extract_uuid_number("line_id")
    )
