"""Jobs on a stream of entity mentions.

Each batch is aggregated within its tasks before anything is shuffled or stored, so a busy site
or entity weighs no more than a quiet one.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, unix_micros

from webentities.functions.times import utc_date
from webentities.operators.affinity.model import AffinityModel
from webentities.operators.counts import ENTITY_KEYS, SITE_ENTITY_KEYS, first_mentions
from webentities.sources.workspace import materialise
from webentities.streaming.job import TableJob


class SiteCounts(TableJob):
    """Keeps each site and entity's ``n`` and ``last_fetched_at`` current in a stored table."""

    def __init__(self, mentions: DataFrame, folder: str):
        schema = "host string, token string, label string, n bigint, last_fetched_at timestamp"
        merge = {"n": F.sum("n"), "last_fetched_at": F.max("last_fetched_at")}
        super().__init__(
            mentions, folder, "site-counts", schema, SITE_ENTITY_KEYS, **merge
        )

    def take_in(self, batch: DataFrame, name: str) -> None:
        rows = batch.select(
            *SITE_ENTITY_KEYS,
            lit(1).alias("n"),
            col("fetched_at").alias("last_fetched_at"),
        )
        self.table.upsert(name, rows)


class DailyEntityCounts(TableJob):
    """Counts each entity per UTC day of fetching.

    A mention is on time if it was loaded within ``grace`` of being fetched; the others go to a
    side table, which commits together with the counts. That test looks at the row alone and needs
    neither watermark nor state, so every row ends up in one of the two, in whatever batch it comes.
    """

    def __init__(
        self, mentions: DataFrame, folder: str, grace: timedelta = timedelta(hours=48)
    ):
        schema = "fetch_day date, token string, label string, n bigint"
        super().__init__(
            mentions,
            folder,
            "daily-counts",
            schema,
            ["fetch_day", *ENTITY_KEYS],
            n=F.sum("n"),
        )
        self._grace = grace

    def take_in(self, batch: DataFrame, name: str) -> None:
        delay = unix_micros("loaded_at") - unix_micros("fetched_at")
        on_time = coalesce(
            delay.between(0, self._grace // timedelta(microseconds=1)), lit(False)
        )
        counted = batch.filter(on_time).select(
            utc_date("fetched_at").alias("fetch_day"), *ENTITY_KEYS, lit(1).alias("n")
        )
        self.table.upsert(name, counted, set_aside=batch.filter(~on_time))

    def set_aside(self) -> DataFrame:
        """The mentions that came too late, too early or without a time of fetching."""
        return self.table.read("set_aside", self.stream.schema.toDDL())


class FirstMentions(TableJob):
    """Appends each entity's very first mention to a table.

    Mentions in loading order give one row per entity, once. Should an earlier mention come in a later
    batch after all, it is appended too and supersedes the first.
    """

    def __init__(self, mentions: DataFrame, folder: str):
        first = "struct<loaded_at: timestamp, capture_id: bigint, sent_no: int, tok_no: int, host: string>"
        schema = f"token string, label string, first {first}"
        super().__init__(
            mentions, folder, "sightings", schema, ENTITY_KEYS, first=F.min("first")
        )

    def take_in(self, batch: DataFrame, name: str) -> None:
        # Once stored, a small batch is known to be small, and the table is scanned without a shuffle.
        candidates = materialise(first_mentions(batch), "candidates")
        known = self.table.unmerged_rows().withColumnRenamed("first", "known")
        beaten = known.join(candidates, list(ENTITY_KEYS)).filter(
            col("known") <= col("first")
        )
        self.table.upsert(name, candidates.join(beaten, list(ENTITY_KEYS), "left_anti"))

    def result(self) -> DataFrame:
        return self.table.rows().select(
            *ENTITY_KEYS, "first.loaded_at", "first.capture_id", "first.host"
        )


class PageAffinity(TableJob):
    """Keeps each capture's mean score under a fixed model; a low one is unusual for its site.

    The table holds sums, so a capture's mentions may arrive in any number of batches.
    """

    def __init__(self, mentions: DataFrame, folder: str, model: AffinityModel):
        schema = "capture_id bigint, host string, n_mentions bigint, n_scored bigint, score_sum double"
        sums = {name: F.sum(name) for name in ("n_mentions", "n_scored", "score_sum")}
        super().__init__(
            mentions, folder, "page-scores", schema, ["capture_id", "host"], **sums
        )
        self._model = model

    def take_in(self, batch: DataFrame, name: str) -> None:
        self.table.upsert(name, self._model.capture_scores(batch))

    def result(self) -> DataFrame:
        return (
            self.table.rows()
            .withColumn("mean_score", try_divide("score_sum", "n_scored"))
            .drop("score_sum")
        )
