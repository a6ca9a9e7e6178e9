"""Helpers to avoid building or evaluating expensive expressions more than once.

A Column is an unevaluated expression. Spark re-evaluates it at every reference: for each element
inside a lambda, and again in each filter pushed down below the projection.
"""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, explode_outer, transform

T = TypeVar("T")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters and lambdas read its output instead of recomputing it."""
    return explode_outer(array(value))


def reused(build: Callable[..., T]) -> Callable[..., T]:
    """Memoise a function that builds columns from Python values, keyed by SparkContext and arguments.

    Each Column operation is a call into the JVM, and building a parser takes thousands of them.
    Without caching, streaming and incremental jobs would spend seconds on this in every batch.
    """

    @lru_cache(maxsize=16)
    def cached_build(_context: object, *args: object) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> T:
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper
