"""Load-balancing helpers: a skew-tolerant join and repartitioning for compute-heavy rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table that has one or a few rows per join key.

    There is no broadcast hint. Spark broadcasts the lookup table only if its size is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.

    In a shuffle join, adaptive query execution (AQE) splits a hot key across tasks according to its
    size, but only if both sides come directly from an exchange. A table that was just grouped by
    ``keys`` would pass its partitioning on to the join and disable this skew handling. Passing
    its rows through a one-element generator hides that partitioning from the planner.
    """
    unpartitioned = lookup.select(inline(array(struct(*lookup.columns))))
    return df.join(unpartitioned, list(keys), how)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into the session's configured number of shuffle partitions.

    AQE coalesces partitions by size in bytes, which leaves cores idle when rows are small but
    expensive to process. An explicit partition count prevents this.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
