"""Jobs that load, merge and compare the count lines saved by previous runs."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, max_by, split

from webentities.functions.lines import SITE_COUNTS_FOLDER
from webentities.operators import saved_counts
from webentities.operators.counts import SITE_ENTITY_KEYS
from webentities.session import run_concurrently
from webentities.sources.batches import UpsertTable
from webentities.sources.filesystem import list_child_names, join
from webentities.sources.sinks import is_complete, write_table
from webentities.sources.tables import load_repartitioned
from webentities.sources.workspace import materialise, new_folder


def read_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts of all completed runs in a folder as ``folder`` and ``line_text`` columns."""
    return _read_run_lines(spark, folder, _list_completed_runs(spark, folder))


def history_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the history table, which aggregates counts per site and entity across all merged runs."""
    return UpsertTable(
        spark,
        folder,
        schema=(
            "host string, token string, label string, n_total bigint, n_runs bigint, "
            "first_run bigint, last_run bigint, last_n bigint"
        ),
        keys=SITE_ENTITY_KEYS,
        merge=[
            F.sum("n_total").alias("n_total"),
            F.sum("n_runs").alias("n_runs"),
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
            max_by("last_n", "last_run").alias("last_n"),
        ],
    )


def merge_run(history: UpsertTable, counts: DataFrame, run_epoch: int) -> None:
    """Upsert one run of the parsed ``counts`` into the history table, unless it is already merged."""
    grouped_counts = counts.filter(col("run_epoch") == run_epoch).groupBy(
        *SITE_ENTITY_KEYS
    )
    epoch = lit(run_epoch).cast("bigint")
    updates = grouped_counts.agg(
        F.sum("n").alias("n_total"),
        lit(1).cast("bigint").alias("n_runs"),
        epoch.alias("first_run"),
        epoch.alias("last_run"),
        F.sum("n").alias("last_n"),
    )
    history.upsert(f"run-{run_epoch}", updates)


def merge_saved_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the completed runs in a folder into its history table, and return the table.

    Only runs that have not been merged yet are read.
    """
    history = history_table(spark, join(folder, "history"))
    for run_name in _list_completed_runs(spark, folder):
        counts = saved_counts.parse_count_lines(
            _read_run_lines(spark, folder, [run_name])
        )
        merge_run(history, counts, int(run_name.removeprefix(SITE_COUNTS_FOLDER)))
    return history.rows()


def saved_counts_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid lines to a typed table partitioned by run, and quarantine invalid lines."""
    output = output or new_folder(spark, "saved-counts")
    lines = load_repartitioned(spark, data_dir, "count_lines")
    counts, _ = run_concurrently(
        spark,
        lambda: write_table(
            saved_counts.parse_count_lines(lines), join(output, "counts"), "run_epoch"
        ),
        lambda: write_table(
            saved_counts.invalid_count_lines(lines), join(output, "quarantine")
        ),
    )
    return counts


def saved_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the saved runs sequentially into the history table in ``output``, and return the table.

    The latest run is replayed to simulate a scheduler retry. The table tracks merged runs, so the
    replay is a no-op.
    """
    history = history_table(
        spark, join(output or new_folder(spark, "saved-counts"), "history")
    )
    counts = _stored_counts(spark, data_dir)
    run_epochs = sorted(
        row.run_epoch for row in counts.select("run_epoch").distinct().collect()
    )
    for run_epoch in run_epochs + run_epochs[-1:]:
        merge_run(history, counts, run_epoch)
    return history.rows()


def saved_counts_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-site entity counts that were added, removed, increased or decreased in the latest run."""
    return saved_counts.latest_changes(_stored_counts(spark, data_dir))


def _list_completed_runs(spark: SparkSession, folder: str) -> list[str]:
    run_names = [
        name
        for name in list_child_names(spark, folder)
        if re.fullmatch(f"{SITE_COUNTS_FOLDER}[0-9]+", name)
    ]
    return [name for name in run_names if is_complete(spark, join(folder, name))]


def _read_run_lines(spark: SparkSession, folder: str, runs: list[str]) -> DataFrame:
    lines = spark.read.text([join(folder, name) for name in runs])
    run_folder = element_at(split("_metadata.file_path", "/"), -2)
    return lines.select(run_folder.alias("folder"), col("value").alias("line_text"))


def _stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = saved_counts.parse_count_lines(
        load_repartitioned(spark, data_dir, "count_lines")
    )
    return materialise(counts, "saved-counts", partition_by="run_epoch")
