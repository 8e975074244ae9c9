"""Join helpers for skewed keys and for inputs of very different sizes.

No join in this library forces a broadcast of unbounded data. Spark broadcasts a side that it finds
to be small, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermesh.operators.bloom import bloom_prefilter


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so a plain join would skip that shuffle
    and send a hot key to one task. Rebalancing the aggregate, the small side, restores the split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(aggregate.hint("rebalance"), keys, how)


def prefilter_unless_broadcast(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table to reduce the shuffle in an inner join with an incoming batch.

    If Spark will broadcast either side, the table is returned unchanged. Otherwise a bounded-size
    Bloom filter of the batch's keys drops nearly all unmatched rows.
    """
    return (
        stored
        if fits_broadcast(incoming.select(*keys))
        else prefilter_for_shuffle_join(stored, incoming, keys)
    )


def prefilter_for_shuffle_join(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_unless_broadcast``, but for joins that never broadcast the batch."""
    return stored if fits_broadcast(stored) else bloom_prefilter(stored, incoming, keys)


def find_matching_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large stored table whose keys appear in a batch, as in a semi-join.

    The table is scanned, but the shuffle size scales with the batch.
    """
    incoming_keys = incoming.select(*keys).distinct()
    return join_aggregate(
        prefilter_unless_broadcast(stored, incoming, keys), incoming_keys, keys
    ).select(*stored.columns)


def find_existing_keys(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of a large stored table that appear in a batch. The table must not be skewed.

    Anti-joining the batch with the table would shuffle the whole table. Using this result instead
    makes the shuffle size scale with the batch.

    Spark underestimates the size of an id column among many short columns, and would broadcast it
    through the driver. The hints force a sort-merge join, both here and in the caller's join, so
    only the Bloom filter is broadcast.
    """
    candidates = prefilter_for_shuffle_join(stored.select(*keys), incoming, keys)
    incoming_keys = incoming.select(*keys).distinct()
    return candidates.join(incoming_keys.hint("merge"), list(keys)).hint("merge")


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose keys are not in a large stored table, via ``find_existing_keys``."""
    return join_aggregate(
        incoming, find_existing_keys(incoming, stored, keys), keys, "left_anti"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= threshold
