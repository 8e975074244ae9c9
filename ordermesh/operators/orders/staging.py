"""Append staged rows to the twelve tables, enforcing all constraints.

The store is queried once for all tables. The remaining checks involve only staged rows and run on
parent tables first, so that a rejection cascades to dependent rows. Results are joined back on
``seq``, never on an id or name, which could be skewed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import empty_dataframe, union_all
from ordermesh.functions.names import name_key
from ordermesh.functions.rules import first_matching_rule
from ordermesh.model.orders import TABLES, Tables
from ordermesh.operators.joins import find_new_rows, find_existing_keys
from ordermesh.operators.orders import constraints
from ordermesh.operators.orders.constraints import ROW_KEY
from ordermesh.sources.order_store import append_rows
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Warehouse

# Tables for the outcome of every staged row, and for the original rejected rows with their outcome.
OUTCOMES = "staged_outcomes"
QUARANTINE_TABLE = "quarantine/staged_rows"

APPENDED = "appended"


def append_staged(store: Warehouse, batch_id: str, staged: DataFrame) -> None:
    """Append the rows that satisfy all constraints and quarantine the rest, in a single batch."""
    if batch_id in store.batches:
        return
    with Scratch(store.spark) as scratch:
        append_rows(store, batch_id, prepare_staged(store, staged, scratch))


def prepare_staged(
    tables: Tables, staged: DataFrame, scratch: Scratch
) -> dict[str, DataFrame]:
    """Return the rows a staged batch would add to each table, without writing to the store."""
    validated = scratch.keep(validate_staged_rows(staged, tables, scratch))
    is_accepted = F.col("outcome") == APPENDED
    audit_tables = {
        OUTCOMES: validated.select("seq", "table_name", "outcome"),
        QUARANTINE_TABLE: validated.filter(~is_accepted),
    }
    return {
        name: table.rows_in(validated.filter(is_accepted))
        for name, table in TABLES.items()
    } | audit_tables


def validate_staged_rows(
    staged: DataFrame, tables: Tables, scratch: Scratch
) -> DataFrame:
    """Return the staged rows with an ``outcome`` column.

    The outcome is the first match among ``missing_value``, ``too_long``, ``bad_value``, ``orphan``,
    ``duplicate_id`` and ``duplicate_name``, or ``appended`` if none applies. When rows share an id
    or a product name, the one with the lowest ``seq`` that passed the earlier checks is kept.
    """
    row_error = first_matching_rule(constraints.row_validation_rules())
    unknown_ids = scratch.keep(
        _find_ids_not_in_store(staged, staged.filter(row_error.isNull()), tables)
    )
    unresolved_references = unknown_ids.filter("is_reference")
    new_ids = unknown_ids.filter("NOT is_reference")

    claimed_ids = appended = empty_dataframe(
        scratch.spark, "table_name string, id string, seq long"
    )
    for level_tables in _tables_by_depth():
        level_references = unresolved_references.filter(
            F.col("child_table").isin(level_tables)
        )
        candidates = scratch.keep(
            new_ids.filter(F.col("table_name").isin(level_tables))
            .join(
                level_references.join(appended, ROW_KEY, "left_anti"),
                "seq",
                "left_anti",
            )
            .groupBy(*ROW_KEY)
            .agg(F.min("seq").alias("seq"))
        )
        claimed_ids = claimed_ids.unionByName(candidates)
        if "products" in level_tables:
            candidates = scratch.keep(
                _drop_duplicate_product_names(candidates, staged, tables)
            )
        appended = appended.unionByName(candidates)

    # Outcomes in order of precedence. An otherwise valid row in none of these has a duplicate id.
    rows_by_outcome = {
        APPENDED: appended,
        "duplicate_name": claimed_ids.filter(F.col("table_name") == "products"),
        "orphan": unresolved_references.join(appended, ROW_KEY, "left_anti"),
    }
    ranks = union_all(
        df.select("seq", F.lit(rank).alias("rank"))
        for rank, df in enumerate(rows_by_outcome.values())
    )
    ranked_outcome = F.get(F.lit(list(rows_by_outcome)), "rank")
    return staged.join(
        ranks.groupBy("seq").agg(F.min("rank").alias("rank")), "seq", "left"
    ).select(
        *staged.columns,
        F.coalesce(row_error, ranked_outcome, F.lit("duplicate_id")).alias("outcome")
    )


def _tables_by_depth() -> list[list[str]]:
    """Group the model tables by dependency depth, so each group references only earlier groups."""
    depths = sorted({table.depth for table in TABLES.values()})
    return [
        [name for name, table in TABLES.items() if table.depth == depth]
        for depth in depths
    ]


def _find_ids_not_in_store(
    staged: DataFrame, valid_rows: DataFrame, tables: Tables
) -> DataFrame:
    """Return the foreign keys of staged rows and primary keys of valid rows that are not stored."""
    staged_ids = union_all(
        [
            constraints.references(staged).withColumn("is_reference", F.lit(True)),
            valid_rows.select("seq", *ROW_KEY, F.lit(False).alias("is_reference")),
        ],
        fill_missing=True,
    ).select("seq", "child_table", *ROW_KEY, "is_reference")
    return find_new_rows(staged_ids, constraints.stored_ids(tables), ROW_KEY)


def _drop_duplicate_product_names(
    candidates: DataFrame, staged: DataFrame, tables: Tables
) -> DataFrame:
    """Drop candidate products whose name is already stored or used by an earlier candidate."""
    is_product = F.col("table_name") == "products"
    staged_names = staged.filter(is_product).select(
        "seq", name_key("name").alias("name")
    )
    stored_names = tables["products"].select(name_key("name").alias("name"))
    first_occurrences = (
        staged_names.join(candidates, "seq", "left_semi")
        .groupBy("name")
        .agg(F.min("seq").alias("seq"))
        .join(
            find_existing_keys(staged_names, stored_names, ["name"]),
            "name",
            "left_anti",
        )
    )
    return candidates.filter(~is_product).unionByName(
        candidates.join(first_occurrences, "seq", "left_semi")
    )
