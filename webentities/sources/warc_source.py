"""Web archives as a Spark data source, for notebooks and SQL::

    read_warc(spark, "hdfs://name-node/crawl", recordType="response").createTempView("responses")

Jobs that select their files with a join use :class:`~webentities.sources.archives.Archives`, which returns the same rows.
"""

import json
import posixpath
from collections.abc import Iterator, Mapping
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from webentities.sources.archives import (
    INPUT_PREFIX,
    RECORDS_SCHEMA,
    TASK_BYTES,
    UPLOAD_SUFFIX,
    Archives,
    record_rows,
)
from webentities.sources.filesystem import is_url
from webentities.sources.pieces import to_arrow_batches
from webentities.sources.task_folder import TaskFolder

_WHOLE_FILE_SPLIT = {"start": 0, "first_record_no": 0}


def read_warc(
    spark: SparkSession, path: str, schema: str | None = None, **options: str | bool
) -> DataFrame:
    """Read with ``spark.read.format("warc")``, supplying the options a data source can't determine itself.

    These are the session's storage settings and the splits of large files, which take a Spark job to compute.
    """
    spark.dataSource.register(WarcDataSource)
    folder = TaskFolder.of(spark, path)
    splits = Archives.of(
        path, spark.createDataFrame(_list_matching_files(folder, options))
    ).outsize_pieces()
    defaults = {
        "minPartitions": spark.sparkContext.defaultParallelism,
        "pieces": json.dumps(splits),
        **folder.settings,
    }
    return spark.read.load(folder.url, "warc", schema, **defaults | options)


class WarcDataSource(DataSource):
    """Data source for the archive records in a folder. A path without a URL scheme is treated as local or mounted.

    Options:
        pathGlobFilter: Glob for the file names to read. Defaults to ``CC*``.
        recursiveFileLookup: Whether to search subfolders. Defaults to false.
        recordType: A single record type to read. Defaults to all types.
        minPartitions: The number of tasks to distribute a small folder across. Defaults to 8.
        fs.*, dfs.*: Hadoop storage settings, passed by :func:`read_warc`.
        pieces: Splits of large files, also passed by :func:`read_warc`. Any other file is read by one task.

    Pass a schema with a subset of the columns to prune the rest in the reader. The record type is an option rather
    than a pushed-down filter, because Spark 4.1 retains such filters for later queries on the same DataFrame.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORDS_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WarcReader(
            self.options,
            pa.schema([RECORDS_SCHEMA.field(name) for name in schema.names]),
        )


class _WarcReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: pa.Schema):
        path = options["path"]
        self._folder = TaskFolder(
            path if is_url(path) else f"file:{posixpath.abspath(path)}", dict(options)
        )
        self._options = options
        self._schema = schema

    def partitions(self) -> list[InputPartition]:
        """Assign splits round-robin, largest first, so that partitions are roughly equal in bytes."""
        splits, files = json.loads(
            self._options.get("pieces", "[]")
        ), _list_matching_files(self._folder, self._options)
        split_paths = {split["file_path"] for split in splits}
        splits += [
            file | _WHOLE_FILE_SPLIT
            for file in files.to_pylist()
            if file["file_path"] not in split_paths
        ]
        splits.sort(key=lambda split: -split["size_bytes"])
        n_tasks_by_size = sum(split["size_bytes"] for split in splits) // TASK_BYTES
        n_tasks = max(
            1,
            min(
                len(splits),
                max(n_tasks_by_size, int(self._options.get("minPartitions", 8))),
            ),
        )
        return [InputPartition(splits[i::n_tasks]) for i in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        folder = self._folder.connect()
        record_type = self._options.get("recordType")
        rows = (
            row
            for split in partition.value
            for row in record_rows(folder, split, record_type)
        )
        return to_arrow_batches(rows, self._schema)


def _list_matching_files(
    folder: TaskFolder, options: Mapping[str, str | bool]
) -> pa.Table:
    listing = folder.connect().listing(
        str(options.get("recursiveFileLookup")).lower() == "true"
    )
    pattern = options.get("pathGlobFilter", f"{INPUT_PREFIX}*")
    paths = listing["file_path"].to_pylist()
    mask = [
        fnmatchcase(posixpath.basename(path), pattern)
        and not path.endswith(UPLOAD_SUFFIX)
        for path in paths
    ]
    return listing.filter(pa.array(mask, pa.bool_()))
