"""Output sinks. Sinks never overwrite: writing to an existing path is an error."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from webentities.sources.filesystem import exists, join


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one UTF-8 JSON object per row, nulls included, and return a DataFrame that reads them back."""
    df.write.json(path, encoding="UTF-8", ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def write_sorted_lines(
    df: DataFrame, line: Column, sort_key: Column, path: str
) -> None:
    """Write one text line per row, globally sorted by ``sort_key`` when the files are read in name order.

    Most entities have a count of one, and a plain sort would cause skew by sending all equal values
    to one task. Range partitioning therefore uses a row hash as a tiebreaker. Within a partition ties
    are left unordered, so the sort needs only a single numeric key.
    """
    partitioned = df.repartitionByRange(sort_key, xxhash64(*df.columns))
    partitioned.sortWithinPartitions(sort_key).select(line).write.text(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark has finished writing a folder, based on its ``_SUCCESS`` marker."""
    return exists(spark, join(path, "_SUCCESS"))


def next_unused_epoch(spark: SparkSession, folder: str, *prefixes: str) -> int:
    """Return the first epoch second from now for which no ``<prefix><epoch>`` path exists in ``folder``."""
    epoch = int(time.time())
    while any(exists(spark, join(folder, f"{prefix}{epoch}")) for prefix in prefixes):
        epoch += 1
    return epoch
