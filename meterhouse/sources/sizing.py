"""Tune Spark settings to keep task sizes bounded as tables grow.

Spark sizes tasks by compressed bytes. A reading takes about seven bytes on disk and twenty times
that in a sort or aggregation, so a default-sized task would need gigabytes of memory.
"""

import math
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# Per-task size targets for scans and shuffles.
SCAN_BYTES = 16 << 20
SHUFFLE_BYTES = 16 << 20
SHUFFLE_ROWS = 500_000
# Concurrent output writers per task. A task only sorts by partition if it writes to more partitions than this.
_MAX_OPEN_FILES = 16

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Per-task buffer limits for large text values: rows per scan batch, bytes per Arrow batch, and bytes per row group.
_TEXT_BATCH_CONFIG = {
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "parquet.block.size": 8 << 20,
}

_lock = threading.Lock()
# Per-session stacks of the settings saved on entering each active block. The first entry is the caller's original config.
_saved_configs: WeakKeyDictionary[SparkSession, list[dict[str, str | None]]] = (
    WeakKeyDictionary()
)
_saved_batch_configs: WeakKeyDictionary[SparkSession, list[dict[str, str | None]]] = (
    WeakKeyDictionary()
)


def estimate_shuffle_partitions(row_count: int) -> int:
    """Return the number of partitions needed to shuffle `row_count` rows."""
    return max(1, math.ceil(row_count / SHUFFLE_ROWS))


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Cap task sizes within the block, so more data produces more tasks rather than larger ones.

    `row_count` estimates the rows in the largest shuffle. Stricter session limits are preserved, and the
    original config is restored when the session's last active block exits. Results are unaffected.
    """
    conf = spark.conf
    with _lock:
        limits = {
            _MAX_PARTITION_BYTES_KEY: min(
                _parse_byte_size(conf.get(_MAX_PARTITION_BYTES_KEY)), SCAN_BYTES
            ),
            _ADVISORY_PARTITION_SIZE_KEY: min(
                _parse_byte_size(conf.get(_ADVISORY_PARTITION_SIZE_KEY)), SHUFFLE_BYTES
            ),
            _SHUFFLE_PARTITIONS_KEY: max(
                int(conf.get(_SHUFFLE_PARTITIONS_KEY)),
                estimate_shuffle_partitions(row_count),
            ),
            _MAX_WRITERS_KEY: max(int(conf.get(_MAX_WRITERS_KEY)), _MAX_OPEN_FILES),
        }
        _saved_configs.setdefault(spark, []).append(
            {key: conf.get(key, None) for key in limits}
        )
        for key, limit in limits.items():
            conf.set(key, str(limit))
    try:
        yield
    finally:
        with _lock:
            previous_config = _saved_configs[spark].pop()
            if not _saved_configs[spark]:
                _restore_config(spark, previous_config)


def limit_text_batch_sizes(spark: SparkSession) -> None:
    """Cap the session's scan batch, Arrow batch and Parquet row group sizes for large text values.

    Spark's defaults suit small rows. With large text, each buffer takes tens of megabytes, and executors
    retain the heap and native memory allocated for them. Stricter session limits are preserved.
    """
    with _lock:
        for key, limit in _TEXT_BATCH_CONFIG.items():
            spark.conf.set(
                key, str(min(_parse_byte_size(spark.conf.get(key, str(limit))), limit))
            )


@contextmanager
def restoring_batches(spark: SparkSession) -> Iterator[None]:
    """Restore the settings changed by `limit_text_batch_sizes` when the session's last active block exits."""
    with _lock:
        _saved_batch_configs.setdefault(spark, []).append(
            {key: spark.conf.get(key, None) for key in _TEXT_BATCH_CONFIG}
        )
    try:
        yield
    finally:
        with _lock:
            previous_config = _saved_batch_configs[spark].pop()
            if not _saved_batch_configs[spark]:
                _restore_config(spark, previous_config)


def _restore_config(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
