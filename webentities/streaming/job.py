"""Base classes and helpers for streaming job input, storage and lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from webentities.session import is_local
from webentities.sources.batches import UpsertTable
from webentities.sources.filesystem import join
from webentities.sources.tables import SCHEMAS
from webentities.sources.workspace import temporary_tables

_POLL_SECONDS = 5

# Starting a job temporarily changes the session config, so jobs must start one at a time.
_query_start_lock = Lock()

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the named table's schema.

    Each micro-batch reads all new files, up to ``max_batch_bytes`` if set. Batch size does not affect job results.
    """
    limit_options = (
        {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(recursiveFileLookup=True, **limit_options)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that keep their tables and checkpoints in one ``folder`` on shared storage.

    Tables and checkpoints must stay together: the checkpoint tracks which batches have been read, and
    each table tracks which it has committed. A batch replayed after a restart is therefore written exactly once.
    """

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return stream writers by query name, configured except for checkpoint location and trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        with _query_start_lock, _stream_defaults(self.spark):
            return [
                writer.option("checkpointLocation", self.path("checkpoints", name))
                .trigger(**(trigger or {"processingTime": "1 minute"}))
                .start()
                for name, writer in self.writers().items()
            ]

    def run(self, **trigger: str | bool) -> None:
        """Start the job and block until it terminates. If any query fails, all are stopped."""
        queries = self.start(**trigger)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.run(availableNow=True)

    def path(self, *parts: str) -> str:
        """Return a path inside the job's folder."""
        return join(self.folder, *parts)

    def appender(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to one of the job's Parquet tables."""
        return df.writeStream.format("parquet").option("path", self.path(table_name))

    def appended(self, df: DataFrame, table_name: str) -> DataFrame:
        """Read the rows committed so far by :meth:`appender`, using the schema of ``df``."""
        return self.spark.read.schema(df.schema).parquet(self.path(table_name))


class TableJob(StreamJob):
    """A job that upserts each micro-batch into one table. The table is its only state, so Spark can split hot keys."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        name: str,
        schema: str,
        keys: Sequence[str],
        **merge: Column,
    ):
        super().__init__(stream, folder)
        self._name = name
        aggregates = [aggregate.alias(column) for column, aggregate in merge.items()]
        self.table = UpsertTable(self.spark, self.path(name), schema, keys, aggregates)

    @abstractmethod
    def take_in(self, batch_df: DataFrame, name: str) -> None:
        """Process a micro-batch and upsert the result under the given batch name."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {self._name: self.stream.writeStream.foreachBatch(self._take_in_once)}

    def result(self) -> DataFrame:
        return self.table.rows()

    def _take_in_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if batch_name not in self.table:
            with temporary_tables(self.spark):
                self.take_in(batch_df, batch_name)
            self.table.remove_superseded()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys the session has not set.

    State is stored in RocksDB because it quickly outgrows the heap. Spark never coalesces state
    partitions, so local mode uses one per core. Each query copies the config at startup.
    """
    defaults = (
        {}
        if spark.conf.get(_STATE_PROVIDER_SETTING, None)
        else dict(_ROCKSDB_STATE_SETTINGS)
    )
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
