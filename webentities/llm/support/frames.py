"""DataFrame helpers that make operators robust to duplicate ids and column name collisions."""

from collections.abc import Callable, Collection, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, least, row_number, to_json

from webentities.functions.evaluation import once
from webentities.llm.support.arrays import iter_slices
from webentities.operators.graph import component_roots
from webentities.sources.workspace import materialise

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that is not already in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated once."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, once(struct))
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_passthrough_columns(
    df: DataFrame, input_cols: Collection[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` and return the columns of ``df``, aliasing all but ``input_cols`` so they aren't overwritten."""
    aliases = [
        name if name in input_cols else unique_column_name(df, f"other_{n}")
        for n, name in enumerate(df.columns)
    ]
    return func(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the first row per key, ordered by ``order_col``.

    The initial check for duplicates reads only the key column.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("n")).filter(col("n") > 1).isEmpty():
        return df
    rank_col = unique_column_name(df, "place")
    key_window = Window.partitionBy(key).orderBy(
        col(order_col).asc_nulls_last(), to_json(F.struct("*"))
    )
    return (
        df.withColumn(rank_col, row_number().over(key_window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Text batches would reach Spark's 64 MB default, and each task holds several such buffers off-heap.
    The setting can't be restored, because the DataFrame is evaluated lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def map_slices(
    values: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply an Arrow function to a column in slices of bounded size. ``func_factory`` creates it once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield from map(func, iter_slices(batch))

    use_small_batches(SparkSession.active())
    # The optimiser would inline a deterministic UDF into every filter and projection that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def components(pairs: DataFrame, node_col: str) -> DataFrame:
    """Find connected components in a two-column edge list, using the smallest reachable node as ``component_id``.

    The smallest node of each component is omitted from the result.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialise(edges.filter(col("high") != col("low")).distinct(), "links")
    return component_roots(edges).select(
        col("high").alias(node_col), col("low").alias("component_id")
    )
