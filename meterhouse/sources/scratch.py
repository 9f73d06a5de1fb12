"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import MissingInputError
from meterhouse.sources.folders import Folder, TemporaryFolder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return TemporaryFolder(Folder(spark, _checkpoint_root(spark)))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything `materialize` wrote inside the block. Required for jobs that run indefinitely."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def releasing_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a `scratch_scope`. The returned DataFrame must depend only on stored tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation.

    Unlike caching, this truncates the lineage and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = ((_scope.get() or create_scratch_folder(spark)) / uuid.uuid4().hex).path
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise MissingInputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_checkpoint_root()


@cache
def _local_checkpoint_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="meterhouse-")
