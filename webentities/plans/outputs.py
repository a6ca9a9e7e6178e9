"""Run outputs: sorted count lines, the trained model and sorted predictions."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, avg, desc, lit

from webentities.functions import lines
from webentities.operators.affinity import als
from webentities.operators.affinity.model import (
    AffinityModel,
    AlsSettings,
    squared_error,
)
from webentities.sources.filesystem import exists, join
from webentities.sources.models import save_model
from webentities.sources.sinks import next_unused_epoch, is_complete, write_sorted_lines
from webentities.sources.workspace import materialise, new_folder

MODEL_FOLDER = "model"
JOB_DESCRIPTION = "spark.job.description"

logger = logging.getLogger("webentities")


@contextmanager
def phase(spark: SparkSession, name: str) -> Iterator[None]:
    """Set the Spark job description to identify a phase in the event log, and log its duration."""
    sc = spark.sparkContext
    start_time = time.monotonic()
    previous_description = sc.getLocalProperty(JOB_DESCRIPTION)
    sc.setJobDescription(name)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)
    logger.info("Finished %s in %.1f s", name, time.monotonic() - start_time)


@dataclass(frozen=True)
class RunOutput:
    """Writer for one run's outputs, stored in subfolders of ``folder`` suffixed with the run's ``epoch``."""

    spark: SparkSession
    folder: str
    epoch: int

    @classmethod
    def start(cls, spark: SparkSession, folder: str | None = None) -> "RunOutput":
        """Start a run with an unused epoch in ``folder``, or in a new folder if none is given."""
        folder = folder or new_folder(spark, "run")
        output_names = (
            lines.SITE_COUNTS_FOLDER,
            lines.PREDICTIONS_FOLDER,
            MODEL_FOLDER,
        )
        return cls(spark, folder, next_unused_epoch(spark, folder, *output_names))

    def path(self, name: str) -> str:
        """Return the path of the named output for this run."""
        return join(self.folder, f"{name}{self.epoch}")

    @property
    def has_counts(self) -> bool:
        """Whether the run's counts have been fully written."""
        return is_complete(self.spark, self.path(lines.SITE_COUNTS_FOLDER))

    @property
    def has_model(self) -> bool:
        """Whether the run's model folder exists, even if only partially written."""
        return exists(self.spark, self.path(MODEL_FOLDER))

    def save_counts(self, counts: DataFrame) -> DataFrame:
        """Write site counts as text in descending order unless already saved, and return them materialised."""
        with phase(self.spark, "counting"):
            counts_df = materialise(counts, "site-counts")
        if not self.has_counts:
            with phase(self.spark, "saving counts"):
                write_sorted_lines(
                    counts_df,
                    lines.site_count_line(),
                    desc("n"),
                    self.path(lines.SITE_COUNTS_FOLDER),
                )
        return counts_df

    def save_predictions(self, scored_ratings: DataFrame) -> DataFrame:
        """Write predictions as text in ascending order, and return them materialised to avoid rescoring."""
        with phase(self.spark, "scoring"):
            predictions_df = materialise(scored_ratings, "predictions")
        with phase(self.spark, "saving predictions"):
            path = self.path(lines.PREDICTIONS_FOLDER)
            write_sorted_lines(
                predictions_df, lines.prediction_line(), asc("prediction"), path
            )
        return predictions_df

    def save_model(self, model: AffinityModel) -> AffinityModel:
        """Save the model's site and entity factors, and return the reloaded model."""
        return save_model(model, self.path(MODEL_FOLDER))

    def train_and_predict(
        self, ratings: DataFrame, settings: AlsSettings = AlsSettings()
    ) -> DataFrame:
        """Fit and save a model, then save its predictions on the training ratings.

        Returns the ratings with their ``prediction`` and the model's ``mse``, which is also logged.
        """
        with phase(self.spark, "training"):
            model = self.save_model(als.fit(ratings, settings))
        predictions_df = self.save_predictions(model.score(ratings))
        (mse,) = predictions_df.agg(avg(squared_error())).first()
        logger.info("Mean squared error: %s", mse)
        return predictions_df.withColumn("mse", lit(mse).cast("double"))
