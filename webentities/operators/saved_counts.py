"""Parse, validate and compare counts saved as text by earlier runs.

Input rows have the columns ``folder`` (the name of the run's output folder) and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    nullif,
    substr,
    substring_index,
    when,
)

from webentities.functions.lines import (
    MISSING_HOST,
    SITE_COUNT_LINE,
    SITE_COUNTS_FOLDER,
    SITE_COUNTS_RUN,
)
from webentities.operators.counts import SITE_ENTITY_KEYS


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``run_epoch``, ``host``, ``token``, ``label`` and ``n``."""
    # Only the token can contain commas, so split on the first comma and the last two.
    line = col("line_text")
    head = substring_index(line, ",", 1)
    tail = substring_index(line, ",", -2)
    token_length = length(line) - length(head) - length(tail) - len(",(,")
    return lines.filter(_is_valid()).select(
        substr("folder", lit(len(SITE_COUNTS_FOLDER) + 1))
        .try_cast("bigint")
        .alias("run_epoch"),
        nullif(substr(head, lit(len("((") + 1)), lit(MISSING_HOST)).alias("host"),
        substr(line, length(head) + len(",(") + 1, token_length).alias("token"),
        substring_index(tail, ")", 1).alias("label"),
        btrim(substring_index(line, ",", -1), lit(")")).try_cast("bigint").alias("n"),
    )


def invalid_count_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid rows that :func:`parse_count_lines` filters out."""
    return lines.filter(~_is_valid())


def latest_changes(counts: DataFrame) -> DataFrame:
    """Return the counts that changed between the two latest runs, with their ``trend``."""
    run_epoch = col("run_epoch")
    latest_epochs = [
        row.run_epoch
        for row in counts.select(run_epoch).distinct().orderBy(run_epoch.desc()).take(2)
    ]
    is_latest_run = run_epoch.isin(latest_epochs[:1])
    totals = (
        counts.filter(run_epoch.isin(latest_epochs))
        .groupBy(*SITE_ENTITY_KEYS)
        .agg(
            F.sum(when(~is_latest_run, col("n")).otherwise(0)).alias("n_old"),
            F.sum(when(is_latest_run, col("n")).otherwise(0)).alias("n_new"),
        )
    )
    n_old, n_new = col("n_old"), col("n_new")
    trend = (
        when(n_old == 0, "new")
        .when(n_new == 0, "gone")
        .when(n_new > n_old, "up")
        .otherwise("down")
    )
    return totals.filter(n_old != n_new).withColumn("trend", trend)


def _is_valid() -> Column:
    valid = col("folder").rlike(SITE_COUNTS_RUN) & col("line_text").rlike(
        SITE_COUNT_LINE
    )
    return coalesce(valid, lit(False))
