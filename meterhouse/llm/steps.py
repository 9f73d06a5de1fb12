"""Checkpointing for corpus-sized intermediate results, with shuffle cleanup to limit disk usage."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
# Per-session stack of config values saved by in-progress checkpoints. The first is the caller's original value.
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint folder and delete its upstream shuffle files.

    Spark would otherwise keep those files until a later garbage collection, even though nothing can read them again.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings[spark].pop())
