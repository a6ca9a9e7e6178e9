"""Intermediate tables, stored in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from webentities.session import is_local, session_settings
from webentities.sources.filesystem import hadoop_location, join
from webentities.sources.sinks import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session has ``spark.checkpoint.dir`` set."""
    return spark.conf.get(CHECKPOINT_SETTING, None) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder, which lasts as long as the process. A
    cluster must name one, because no machine's own disk can be read by the others. Either way the
    Spark context is left with a checkpoint folder, which iterative Spark ML algorithms need.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _process_temporary_folder())
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return join(shared_folder(spark), "webentities", f"{prefix}-{uuid.uuid4().hex}")


def materialise(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Compute ``df`` once, write it to a table in the shared folder and read it back.

    This truncates the lineage, freezes non-deterministic columns, and gives the planner accurate
    size statistics for choosing between broadcasting and shuffling the table.
    """
    return write_table(
        df, _create_temporary_folder(df.sparkSession, prefix), partition_by
    )


def materialise_steps(
    spark: SparkSession, build_result: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Like :func:`materialise`, but for a multi-step computation, cleaning up all intermediate data.

    Each step's shuffle files are deleted as soon as its table is written, and those tables are deleted once
    the result is written. Peak disk usage is therefore that of the largest step, not the sum of all steps.
    """
    folder = _create_temporary_folder(spark, prefix)
    with temporary_tables(spark), session_settings(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        return write_table(build_result(), folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialise` created inside the block.

    DataFrames built inside the block must also be consumed inside it.
    """
    created_folders: list[str] = []
    reset_token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(reset_token)
        for folder in created_folders:
            filesystem, location = hadoop_location(spark, folder)
            filesystem.delete(location, True)


def _create_temporary_folder(spark: SparkSession, prefix: str) -> str:
    folder = new_folder(spark, prefix)
    _temporary_folders.get([]).append(folder)
    return folder


def _process_temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="webentities-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
