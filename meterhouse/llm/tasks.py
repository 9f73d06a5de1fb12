"""Helpers for running vectorised Python inside Spark tasks, on slices of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.sources.scratch import create_scratch_folder

Columns = Mapping[str, object]

# Bytes of text per slice, sized so that the derived arrays fit in the CPU caches.
SLICE_BYTES = 1 << 20

_shipping, _shipped = threading.Lock(), WeakSet()


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each partition's Arrow batches. It must yield mappings from column name to array."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_as_batch(columns, arrow_schema) for columns in function(batches))
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def make_text_udf(
    function: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps each text to a struct of the fields computed by `function`."""
    _ship_package(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def run(texts: pa.Array) -> pa.Array:
        results = (
            function(texts[row_slice]) for row_slice in _slices(texts, SLICE_BYTES)
        )
        return pa.concat_arrays(
            [_as_batch(columns, arrow_schema).to_struct_array() for columns in results]
        )

    # Mark as nondeterministic, or Spark inlines the UDF into each filter on it and starts a worker per copy.
    return F.arrow_udf(run, return_type).asNondeterministic()


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` bytes of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slices(batch["text"], target_bytes)
    )


def _slices(texts: pa.Array, target_bytes: int) -> list[slice]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // target_bytes
    )
    splits = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    ]


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so that they don't need it installed."""
    with _shipping:
        if spark.sparkContext in _shipped:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = create_scratch_folder(spark)
        zip_name = f"{package_dir.name}-tasks.zip"
        folder.write_file(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / zip_name).uri())
        _shipped.add(spark.sparkContext)
