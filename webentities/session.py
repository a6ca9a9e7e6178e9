"""SparkSession helpers and default configuration for the project's jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_STEPS = 4

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One site or entity can make up a third of a crawl, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # ALS shuffles arrays of small vectors, for which Java serialisation is slow.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Recording a Python call site for each column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single iteration or micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let streaming queries share Python workers and compiled code with their parent session.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "webentities", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and spark-submit options override the defaults."""
    overrides = list((settings or {}).items())
    # SparkConf only loads spark-submit options once the JVM gateway is initialised.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName(name).setAll(overrides)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in a thread pool, so that their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
