"""Reusing long expressions, which take thousands of calls into the JVM to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import SparkSession


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Remember the ``Column``s built for some arguments. They live in the JVM, so each context has its own."""

    @lru_cache
    def remembered(context: SparkContext, *arguments: Hashable) -> T:
        return build(*arguments)

    @wraps(build)
    def in_active_context(*arguments: Hashable) -> T:
        return remembered(SparkSession.active().sparkContext, *arguments)

    return in_active_context
