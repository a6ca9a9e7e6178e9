"""Count entities incrementally as archive files land in a crawl folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr

from webentities.operators.counts import SITE_ENTITY_KEYS, site_counts
from webentities.plans.crawl import CrawlSettings, archive_mentions
from webentities.sources.archives import Archives, is_input
from webentities.sources.filesystem import qualify_path, resolve
from webentities.sources.taggers import load_tagger
from webentities.streaming.job import TableJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark skips files a week older than the newest, but late-arriving files must be counted too.
_MAX_FILE_AGE = "36500d"


def read_archive_stream(spark: SparkSession, settings: CrawlSettings) -> DataFrame:
    """Return the input files of a crawl folder as a stream of ``file_path`` and ``size_bytes``.

    File content is not selected, so Spark only tracks which files are new. Files must be moved
    into the folder atomically.
    """
    folder = qualify_path(spark, settings.archive_folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        folder,
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxFilesPerTrigger=settings.files_per_batch,
    )
    file_path = substr("path", lit(len(folder) + 2)).alias("file_path")
    return files.select(file_path, col("length").alias("size_bytes")).filter(
        is_input(settings.file_prefix)
    )


class CrawlCounts(TableJob):
    """Maintains a running count ``n`` per site and entity, tagging each new archive file once."""

    def __init__(
        self, spark: SparkSession, settings: CrawlSettings, folder: str = "live-counts"
    ):
        files = read_archive_stream(spark, settings)
        schema = "host string, token string, label string, n bigint"
        super().__init__(
            files,
            resolve(settings.prefix, folder),
            "site-counts",
            schema,
            SITE_ENTITY_KEYS,
            n=F.sum("n"),
        )
        self._settings = settings
        self._tagger = load_tagger(spark, settings.tagger_folder)

    def take_in(self, batch_df: DataFrame, batch_name: str) -> None:
        archives = Archives.of(self._settings.archive_folder, batch_df)
        self.table.upsert(
            batch_name,
            site_counts(archive_mentions(archives, self._tagger, self._settings)),
        )
