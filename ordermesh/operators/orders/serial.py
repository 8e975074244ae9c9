"""Validate a batch of requests with the same result as loading them one at a time.

An accepted request creates its customer and products. That can make a later request valid, which
can in turn claim an order id ahead of a still later one. Iterative joins resolve every request that
does not depend on an undecided one, leaving only long dependency chains. These are range-partitioned
by ``seq`` into bounded blocks that are processed in parallel. Each block is scanned sequentially,
so a chain within a block needs no extra iteration regardless of its length. Only the steps of
undecided requests carry over to the next iteration.
"""

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.functions.names import name_key
from ordermesh.model.orders import Tables
from ordermesh.operators.joins import join_aggregate
from ordermesh.operators.orders import validation
from ordermesh.operators.orders.requests import flatten_items
from ordermesh.sources.scratch import Scratch

STEPS_PER_BLOCK = 200_000

# A request's actions on rows, in execution order: require that a customer or product exists, claim
# an order id that must not exist yet, and then provide its customer and products to later requests.
_NEEDS, _CLAIMS, _GIVES = 0, 1, 2
_ROW = ["table_name", "key"]

# The verdict of a step in one iteration. A request's verdict is the maximum over its steps.
_PASSES, _WAITS, _FAILS = 0, 1, 2

# Switch to block scans once a join iteration leaves more than this fraction of its steps undecided.
_CHAINED_SHARE = 0.75


def serial_refusals(
    requests: DataFrame,
    tables: Tables,
    scratch: Scratch,
    steps_per_block: int = STEPS_PER_BLOCK,
) -> DataFrame:
    """Return ``seq`` and ``reason`` for each request that a serial load would reject."""
    profile = scratch.keep(validation.profile_requests(requests))
    dependencies = scratch.keep(validation.find_unmet_dependencies(profile, tables))
    steps = scratch.keep(
        _build_dependency_steps(requests, profile, dependencies, tables)
    )
    unmet = _find_unmet_dependencies(steps, scratch, steps_per_block)
    return validation.assign_rejection_reasons(
        profile, dependencies.join(unmet, ["seq", "table_name"], "left_semi"), tables
    )


def _build_dependency_steps(
    requests: DataFrame, profile: DataFrame, dependencies: DataFrame, tables: Tables
) -> DataFrame:
    """Build steps for requests that have or provide a dependency, or share their order ids."""

    def to_steps(df: DataFrame, action: int, table: str, key: Column) -> DataFrame:
        return df.select(
            "seq",
            F.lit(action).alias("action"),
            F.lit(table).alias("table_name"),
            key.alias("key"),
        )

    existing_ids = validation.find_existing_order_ids(profile, tables)
    candidates = join_aggregate(
        profile.where(F.isnull("fault")), existing_ids, "order_id", "left_anti"
    )
    providers = to_steps(
        profile, _GIVES, "customers", F.col("customer_id")
    ).unionByName(
        to_steps(flatten_items(requests), _GIVES, "products", name_key("product_name"))
    )
    dependency_providers = join_aggregate(
        providers, dependencies.select(*_ROW).distinct(), _ROW, "left_semi"
    )
    affected_seqs = dependencies.select("seq").unionByName(
        dependency_providers.select("seq")
    )
    affected_ids = (
        profile.join(affected_seqs, "seq", "left_semi").select("order_id").distinct()
    )
    competing_requests = join_aggregate(profile, affected_ids, "order_id", "left_semi")
    claims = to_steps(competing_requests, _CLAIMS, "orders", F.col("order_id"))
    return union_all(
        [
            dependencies.select("seq", F.lit(_NEEDS).alias("action"), *_ROW),
            claims.unionByName(dependency_providers).join(
                candidates, "seq", "left_semi"
            ),
        ]
    )


def _find_unmet_dependencies(
    steps: DataFrame, scratch: Scratch, steps_per_block: int
) -> DataFrame:
    """Return the dependencies that no earlier accepted request satisfies.

    Each undecided step tracks ``since``: the earliest request accepted so far to provide its row.
    """
    undecided = steps.withColumn("since", F.lit(None).cast("long"))
    pending_count = steps.count()
    use_block_scan = False
    accepted_providers = []
    while pending_count or not accepted_providers:
        blocks = math.ceil(pending_count / steps_per_block)
        verdicts = (
            _walked_verdicts(undecided, blocks)
            if use_block_scan
            else _resolve_verdicts_by_join(undecided)
        )
        evaluated = scratch.keep(undecided.join(verdicts, "seq"))
        is_accepted_provider = (F.col("verdict") == _PASSES) & (
            F.col("action") != _NEEDS
        )
        accepted_providers.append(evaluated.where(is_accepted_provider))

        pending = evaluated.where(F.col("verdict") == _WAITS)
        updated = join_aggregate(
            pending, _first_providers(accepted_providers[-1]), _ROW, "left"
        )
        undecided = updated.select(
            *steps.columns, F.least("since", "first").alias("since")
        )
        previous_count = pending_count
        pending_count = pending.count()
        use_block_scan = (
            use_block_scan or pending_count > _CHAINED_SHARE * previous_count
        )

    dependencies = steps.where(F.col("action") == _NEEDS)
    with_providers = join_aggregate(
        dependencies, _first_providers(union_all(accepted_providers)), _ROW, "left"
    )
    return with_providers.where("first IS NULL OR first >= seq")


def _first_providers(steps: DataFrame) -> DataFrame:
    """Return the lowest ``seq`` that claims or provides each row, as ``first``."""
    return (
        steps.where(F.col("action") != _NEEDS)
        .groupBy(*_ROW)
        .agg(F.min("seq").alias("first"))
    )


def _resolve_verdicts_by_join(undecided: DataFrame) -> DataFrame:
    """Compute each request's ``verdict``, left pending if it depends on an earlier undecided one."""
    is_dependency = F.col("action") == _NEEDS
    verdict = (
        F.when(F.col("action") == _GIVES, _PASSES)
        .when(F.expr("since < seq"), F.when(is_dependency, _PASSES).otherwise(_FAILS))
        .when(F.expr("first < seq"), _WAITS)
        .otherwise(F.when(is_dependency, _FAILS).otherwise(_PASSES))
    )
    steps = join_aggregate(undecided, _first_providers(undecided), _ROW, "left")
    return steps.groupBy("seq").agg(F.max(verdict).alias("verdict"))


def _walked_verdicts(undecided: DataFrame, blocks: int) -> DataFrame:
    """Like ``_resolve_verdicts_by_join``, but a request only waits on those in earlier blocks."""
    return (
        join_aggregate(undecided, _first_providers(undecided), _ROW, "left")
        .withColumn("known", F.expr("(since < seq) IS TRUE"))
        .withColumn("first", F.coalesce("first", "seq"))
        .select("seq", "action", *_ROW, "known", "first")
        .repartitionByRange(blocks, "seq")
        .sortWithinPartitions("seq", "action")
        .mapInPandas(_make_block_resolver(), "seq long, verdict int")
        .groupBy("seq")
        .agg(F.max("verdict").alias("verdict"))
    )


def _make_block_resolver() -> (
    Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
):
    """Build the per-block resolver as a closure, so executors can run it without this package."""

    def resolve_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        provided_keys = {_PASSES: set(), _WAITS: set()}
        block_start = current_seq = verdict = None
        for batch in batches:
            verdicts = []
            for step in batch.itertuples():
                block_start = step.seq if block_start is None else block_start
                if step.seq != current_seq:
                    current_seq, verdict = step.seq, _PASSES
                row_key = (step.table_name, step.key)
                if step.action != _GIVES:
                    exists = step.known or row_key in provided_keys[_PASSES]
                    if not exists and (
                        step.first < block_start or row_key in provided_keys[_WAITS]
                    ):
                        verdict = max(verdict, _WAITS)
                    elif exists != (step.action == _NEEDS):
                        verdict = _FAILS
                if step.action != _NEEDS and verdict != _FAILS:
                    provided_keys[verdict].add(row_key)
                verdicts.append(verdict)
            yield batch[["seq"]].assign(verdict=verdicts)

    return resolve_block
