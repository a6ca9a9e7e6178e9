"""Crawl job profiling: output row counts per stage and resource usage per phase."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    timestamp_millis,
    when,
)

from webentities.operators.counts import (
    ENTITY_KEYS,
    SITE_ENTITY_KEYS,
    site_counts,
    filter_known_sites,
)
from webentities.operators.pages import responses
from webentities.operators.tagging.tokens import OUTSIDE
from webentities.plans.crawl import CrawlSettings, tag_pages
from webentities.plans.outputs import JOB_DESCRIPTION, phase
from webentities.sources.archives import Archives, is_input, list_files
from webentities.sources.taggers import load_tagger
from webentities.sources.workspace import materialise

# Spark event log fields needed to compute per-phase metrics.
_EVENTS_SCHEMA = """
    Event string,
    Properties map<string, string>,
    `Stage Info` struct<`Stage ID`: int>,
    `Stage ID` int,
    `Task Info` struct<`Launch Time`: bigint, `Finish Time`: bigint, Failed: boolean>,
    `Task Metrics` struct<
        `Disk Bytes Spilled`: bigint,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>
    >
"""


def stage_row_counts(spark: SparkSession, settings: CrawlSettings) -> DataFrame:
    """Run the pipeline from files to ratings, and return the output row count ``n`` of each ``stage``.

    The archives are read and tagged once. Counts come from each phase's materialised output,
    because accumulators would double-count retried tasks.
    """
    tagger = load_tagger(spark, settings.tagger_folder)
    with phase(spark, "listing"):
        files = list_files(spark, settings.archive_folder, recursive=True)
        archives = Archives.of(
            settings.archive_folder, files.filter(is_input(settings.file_prefix))
        )
    with phase(spark, "extracting"):
        # Null out non-response record types so classification marks them as rejected instead of dropping them.
        record_type = when(col("record_type") == responses.RESPONSE, col("record_type"))
        records = archives.records(with_headers=False).withColumn(
            "record_type", record_type
        )
        texts = settings.reading.with_text(responses.classify_records(records))
        extracted = materialise(
            texts.select("file_path", "record_no", "record_type", "host", "text"),
            "extracted",
        )
    with phase(spark, "tagging"):
        tokens = tag_pages(extracted.dropna(subset="text"), archives, tagger, settings)
        # Null out the keys of non-entity tokens so they aggregate into a single row.
        key_columns = (
            when(col("label") != OUTSIDE, col(key)).alias(key)
            for key in SITE_ENTITY_KEYS
        )
        counts = materialise(site_counts(tokens.select(*key_columns)), "counted")
    with phase(spark, "counting"):
        n = col("n")
        is_entity = col("label").isNotNull()
        stage_counts = [
            _unpivot_stage_counts(
                files,
                files=count("*"),
                input_files=count_if(is_input(settings.file_prefix)),
            ),
            _unpivot_stage_counts(
                extracted,
                records=count("*"),
                responses=count("record_type"),
                pages=count("text"),
            ),
            _unpivot_stage_counts(
                counts,
                tokens=F.sum(n),
                mentions=F.sum(when(is_entity, n)),
                counts=count_if(is_entity),
            ),
            _unpivot_stage_counts(
                filter_known_sites(counts),
                ratings=count("*"),
                sites=count_distinct("host"),
            ),
            _unpivot_stage_counts(
                filter_known_sites(counts), entities=count_distinct(*ENTITY_KEYS)
            ),
        ]
        return materialise(
            reduce(DataFrame.unionByName, stage_counts).fillna(0), "stages"
        )


def phase_costs(spark: SparkSession, event_log: str) -> DataFrame:
    """Aggregate task metrics per ``phase`` from a completed run's Spark event log file or folder.

    A ``longest_task_seconds`` close to the phase's ``seconds`` indicates a straggler task.
    Tasks outside any phase are reported with a null ``phase``.
    """
    events = spark.read.json(event_log, schema=_EVENTS_SCHEMA)
    stages = events.filter(col("Event") == "SparkListenerStageSubmitted").select(
        "Stage Info.Stage ID", col("Properties")[JOB_DESCRIPTION].alias("phase")
    )
    tasks = events.filter(col("Event") == "SparkListenerTaskEnd").select(
        "Stage ID", "Task Info.*", "Task Metrics.*"
    )
    start = col("Launch Time")
    end = col("Finish Time")
    tasks_by_phase = tasks.join(stages.distinct(), "Stage ID").groupBy("phase")
    metrics = tasks_by_phase.agg(
        timestamp_millis(F.min(start)).alias("started_at"),
        ((F.max(end) - F.min(start)) / 1000).alias("seconds"),
        (F.sum(end - start) / 1000).alias("task_seconds"),
        (F.max(end - start) / 1000).alias("longest_task_seconds"),
        count("*").alias("n_tasks"),
        count_if("Failed").alias("n_failed"),
        F.sum("Shuffle Write Metrics.Shuffle Bytes Written").alias("shuffled_bytes"),
        F.sum("Disk Bytes Spilled").alias("spilled_bytes"),
    )
    return metrics.orderBy("started_at")


def _unpivot_stage_counts(df: DataFrame, /, **aggregations: Column) -> DataFrame:
    wide_counts = df.agg(*(expr.alias(stage) for stage, expr in aggregations.items()))
    return wide_counts.unpivot([], list(aggregations), "stage", "n")
