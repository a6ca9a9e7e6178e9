"""Crawl pipeline: turn a folder of web archives into per-site entity counts, a model and predictions.

Reading, HTTP parsing and boilerplate removal run in the task that opens the file. Only the article
text, a small fraction of the input, is shuffled to balance the tagging load. The mentions are then
checkpointed to avoid recomputing them after executor loss or a restart.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod

from webentities.operators.affinity.model import AlsSettings
from webentities.operators.balance import join_lookup
from webentities.operators.counts import (
    SITE_ENTITY_KEYS,
    site_counts,
    filter_known_sites,
)
from webentities.operators.pages import responses
from webentities.operators.reading import ReadOptions
from webentities.operators.tagging.sequence import SequenceTagger
from webentities.operators.tagging.tokens import filter_mentions
from webentities.plans.outputs import RunOutput, logger, phase
from webentities.session import run_concurrently
from webentities.sources.archives import (
    FILES_SCHEMA,
    INPUT_PREFIX,
    Archives,
    is_input,
    list_files,
    with_arrival_times,
)
from webentities.sources.batches import BatchLog, UpsertTable
from webentities.sources.filesystem import list_child_names, join, resolve, write_text
from webentities.sources.taggers import load_tagger, tagger_id
from webentities.sources.workspace import shared_folder

MENTIONS_SCHEMA = "file_path string, record_no bigint, sent_no int, tok_no int, host string, token string, label string"

# Typical size of an archive file.
_FULL_ARCHIVE_BYTES = 1 << 30
_FULL_ARCHIVE_RECORDS = 150_000


@dataclass(frozen=True)
class CrawlSettings:
    """Input, output and processing settings for a crawl job.

    Attributes:
        prefix: Output folder or URL. Relative paths below are resolved against it.
        repartition_factor: Tagging tasks per gigabyte of archives, the size of one full file.
        archives: Folder containing the archive files.
        tagger: Folder containing a saved tagger.
        checkpoint: Checkpoint folder for mentions. Defaults to the session's ``spark.checkpoint.dir``.
        file_prefix: File name prefix that identifies input files.
        files_per_batch: Files per checkpoint batch, which bounds the work lost on interruption.
        reading: Options for page decoding, boilerplate removal and tokenisation.
        als: ALS model settings.
    """

    prefix: str = "."
    repartition_factor: int = 8
    archives: str = "archives"
    tagger: str = "tagger"
    checkpoint: str | None = None
    file_prefix: str = INPUT_PREFIX
    files_per_batch: int = 20_000
    reading: ReadOptions = ReadOptions()
    als: AlsSettings = AlsSettings()

    def __post_init__(self) -> None:
        if min(self.repartition_factor, self.files_per_batch) < 1:
            raise ValueError(
                "repartition_factor and files_per_batch must be at least 1."
            )

    @property
    def archive_folder(self) -> str:
        """The resolved path of the archive folder."""
        return resolve(self.prefix, self.archives)

    @property
    def tagger_folder(self) -> str:
        """The resolved path of the tagger folder."""
        return resolve(self.prefix, self.tagger)

    def input_files(self, spark: SparkSession) -> DataFrame:
        """List the input files for a run."""
        return list_files(spark, self.archive_folder).filter(is_input(self.file_prefix))

    def checkpoint_folder(self, spark: SparkSession) -> str:
        """Return the resolved path of the checkpoint folder."""
        return (
            resolve(self.prefix, self.checkpoint)
            if self.checkpoint
            else shared_folder(spark)
        )


def archive_mentions(
    archives: Archives, tagger: SequenceTagger, settings: CrawlSettings
) -> DataFrame:
    """Extract entity mentions from archived articles, with their source file and record number."""
    pages = responses.page_records(
        archives.records(responses.RESPONSE, with_headers=False)
    )
    return filter_mentions(
        tag_pages(settings.reading.with_text(pages), archives, tagger, settings)
    )


def tag_pages(
    pages: DataFrame,
    archives: Archives,
    tagger: SequenceTagger,
    settings: CrawlSettings,
) -> DataFrame:
    """Repartition the pages evenly and label every token in their ``text``.

    A full archive's pages are spread over ``repartition_factor`` adjacent partitions. Spreading
    them over all partitions would produce one shuffle block per page on a large crawl.
    """
    factor = settings.repartition_factor
    record_no = col("record_no")
    n_partitions = factor * max(
        1, math.ceil(archives.total_bytes / _FULL_ARCHIVE_BYTES)
    )
    base_partition = F.hash("file_path", floor(record_no / _FULL_ARCHIVE_RECORDS)).cast(
        "bigint"
    )
    partition_id = pmod(
        base_partition + pmod(F.hash(record_no), factor), n_partitions
    ).cast("int")
    texts = pages.select("file_path", "record_no", "host", "text").repartitionById(
        n_partitions, partition_id
    )
    tokens = settings.reading.labelled_tokens(texts, tagger)
    return tokens.select(
        "file_path", "record_no", "sent_no", "tok_no", *SITE_ENTITY_KEYS
    )


class MentionCheckpoint:
    """Checkpointed mentions for a crawl folder, with a manifest of processed files.

    A batch's mentions and manifest rows are committed atomically. Checkpoints are keyed by archive
    folder, tagger and read options, so a retrained tagger gets a new checkpoint.
    """

    def __init__(self, spark: SparkSession, settings: CrawlSettings):
        tagger_version = tagger_id(spark, settings.tagger_folder)
        self._spark = spark
        self._settings = settings
        self.archives = Archives.of(
            settings.archive_folder, settings.input_files(spark)
        )
        checkpoint_name = f"crawl-{_digest(self.archives.folder.url, tagger_version, settings.reading)}"
        self._folder = join(settings.checkpoint_folder(spark), checkpoint_name)
        self.log = BatchLog(spark, join(self._folder, "batches"))

    def tag_batches(self) -> Iterator[int]:
        """Tag pending files in batches, yielding the number of remaining files after each commit."""
        tagger = load_tagger(self._spark, self._settings.tagger_folder)
        pending = self._unfinished()
        while pending.n_files:
            batch = pending.first(self._settings.files_per_batch)
            self._tag(batch, tagger)
            yield pending.n_files - batch.n_files
            if batch is pending:
                return
            pending = self._unfinished()

    def mentions(self) -> DataFrame:
        """Tag pending files and return the checkpointed mentions for the files currently in the folder."""
        is_resumed = bool(self.log.committed())
        for n_remaining in self.tag_batches():
            logger.info("%d archive files are left to tag", n_remaining)
        mentions = self.log.read("mentions", MENTIONS_SCHEMA)
        if not is_resumed:
            return mentions
        removed_files = self._ledger().join(
            self.archives.files, "file_path", "left_anti"
        )
        return (
            mentions
            if removed_files.isEmpty()
            else join_lookup(mentions, removed_files, ["file_path"], "left_anti")
        )

    def output(self) -> RunOutput:
        """Return the run that already saved counts for this exact set of files, or start a new one.

        A new run is recorded with a marker file before it writes, so a restart cannot duplicate counts.
        """
        spark, prefix = self._spark, self._settings.prefix
        marker_folder = join(
            self._folder, "runs", _digest(prefix, self.archives.digest)
        )
        recorded_runs = [
            RunOutput(spark, prefix, int(epoch))
            for epoch in list_child_names(spark, marker_folder)
        ]
        for run in recorded_runs:
            if run.has_counts:
                return run
        run = RunOutput.start(spark, prefix)
        if run not in recorded_runs:
            write_text(spark, join(marker_folder, str(run.epoch)))
        return run

    def _tag(self, batch: Archives, tagger: SequenceTagger) -> None:
        with phase(self._spark, "tagging"), self.log.append("files") as folder:
            mentions = archive_mentions(batch, tagger, self._settings)
            run_concurrently(
                self._spark,
                lambda: mentions.write.parquet(join(folder, "mentions")),
                lambda: batch.files.write.parquet(join(folder, "files")),
            )

    def _ledger(self) -> DataFrame:
        return self.log.read("files", FILES_SCHEMA).select("file_path")

    def _unfinished(self) -> Archives:
        if not self.log.committed():
            return self.archives
        pending_files = self.archives.files.join(
            self._ledger(), "file_path", "left_anti"
        )
        return Archives.of(self._settings.archive_folder, pending_files)


def count_crawl(spark: SparkSession, settings: CrawlSettings) -> DataFrame:
    """Count entity mentions in each site's articles, and write the counts as sorted text.

    An interrupted run resumes from its checkpoint. Rerunning a completed one writes no new output
    unless the input files have changed.
    """
    checkpoint = MentionCheckpoint(spark, settings)
    counts = site_counts(checkpoint.mentions())
    return checkpoint.output().save_counts(counts)


def model_crawl(spark: SparkSession, settings: CrawlSettings) -> DataFrame:
    """Run the full pipeline: save the counts, train the model on them, and save its predictions.

    All three outputs share one run epoch. Retraining on the same files, for example with different
    settings, saves only the model and predictions, under a new epoch.
    """
    checkpoint = MentionCheckpoint(spark, settings)
    counts = site_counts(checkpoint.mentions())
    output = checkpoint.output()
    ratings = filter_known_sites(output.save_counts(counts))
    if output.has_model:
        output = RunOutput.start(spark, settings.prefix)
    return output.train_and_predict(ratings, settings.als)


def merge_new_files(
    spark: SparkSession, settings: CrawlSettings, table: str = "site-counts"
) -> DataFrame:
    """Upsert counts from files added since the last call into the counts table.

    Returns the table, with one row per site and entity: the mention count ``n``, the source file
    count ``n_files``, and the latest ``last_modified_at`` of those files. Counts and the file
    manifest are committed atomically, so no file is counted twice.
    """
    counts_table = UpsertTable(
        spark,
        resolve(settings.prefix, table),
        schema="host string, token string, label string, n bigint, n_files bigint, last_modified_at timestamp",
        keys=SITE_ENTITY_KEYS,
        merge=[
            F.sum("n").alias("n"),
            F.sum("n_files").alias("n_files"),
            F.max("last_modified_at").alias("last_modified_at"),
        ],
    )
    new_files = settings.input_files(spark).join(
        counts_table.read("files", FILES_SCHEMA), "file_path", "left_anti"
    )
    archives = Archives.of(settings.archive_folder, new_files)
    if archives.n_files:
        new_files = with_arrival_times(new_files, settings.archive_folder)
        mentions = archive_mentions(
            archives, load_tagger(spark, settings.tagger_folder), settings
        )
        counts_per_file = mentions.groupBy("file_path", *SITE_ENTITY_KEYS).agg(
            count("*").alias("n")
        )
        updates = join_lookup(counts_per_file, new_files, ["file_path"]).select(
            *SITE_ENTITY_KEYS,
            "n",
            lit(1).cast("bigint").alias("n_files"),
            col("modified_at").alias("last_modified_at"),
        )
        with phase(spark, "merging"):
            counts_table.upsert(
                f"delivery-{len(counts_table.committed())}", updates, files=new_files
            )
    return counts_table.rows()


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
