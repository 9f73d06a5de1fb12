"""Helpers that avoid rebuilding and re-evaluating large column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per Spark application.

    Every operator in an expression requires a JVM call, which a streaming query would otherwise
    repeat in each micro-batch. Expressions are immutable and hold no data, so they are safe to share.
    """
    cached_build = lru_cache(maxsize=64)(
        lambda _spark_context, *args, **kwargs: build(*args, **kwargs)
    )

    @wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`. Spark would otherwise recompute it in every lambda call."""
    return F.get(F.transform(F.array(value), func), 0)
