"""Recursively list and read files on the executors.

Spark's built-in file sources collect every path on the driver, skip names starting with `_` or `.`, and
return no row for an empty file, all of which make them unsuitable for landing files.
"""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import RejectedDataError
from meterhouse.operators.reshape import create_literal_df, union_all
from meterhouse.sources.folders import Folder
from meterhouse.sources.scratch import materialize

# Each file is loaded into a single row, so larger files must be ingested as bulk exports.
MAX_FILE_BYTES = 128 << 20
_BYTES_PER_TASK = 32 << 20


def read_files_recursively(root: Folder, file_names: Collection[str]) -> DataFrame:
    """Return all files under `root` as `folder, file_name, content`. Files not in `file_names` get empty content."""
    # Hadoop and Arrow use different URI schemes for S3.
    filesystem, root_path = fs.FileSystem.from_uri(
        root.uri().replace("s3a://", "s3://", 1)
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := filesystem.get_file_info(fs.FileSelector(path)):
                sizes = pa.array([entry.size for entry in entries], pa.int64())
                yield pa.record_batch(
                    {"path": [entry.path for entry in entries], "bytes": sizes}
                )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_file(path) as file:
                yield pa.record_batch({"path": [path], "content": [file.read()]})

    parallelism = root.spark.sparkContext.defaultParallelism
    listings = []
    folders = create_literal_df(root.spark, [(root_path,)], "path string")
    while not folders.isEmpty():
        listings.append(
            materialize(
                folders.repartition(parallelism).mapInArrow(
                    list_entries, "path string, bytes long"
                )
            )
        )
        folders = listings[-1].where("bytes IS NULL")

    file_name = F.substring_index("path", "/", -1)
    files = union_all(listings).dropna(subset="bytes")
    matched_files = files.where(file_name.isin(*file_names))
    unmatched_files = files.where(~file_name.isin(*file_names))
    total_bytes, largest_file = matched_files.agg(
        F.sum("bytes"), F.max(F.struct("bytes", "path"))
    ).first()
    if largest_file and largest_file.bytes > MAX_FILE_BYTES:
        raise RejectedDataError(
            f"{largest_file.path} is too large for a delivery; load it with ingest_exports"
        )
    num_partitions = max(parallelism, (total_bytes or 0) // _BYTES_PER_TASK)
    loaded_files = matched_files.repartition(num_partitions).mapInArrow(
        read_contents, "path string, content binary"
    )
    return union_all([loaded_files, unmatched_files]).select(
        F.regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
        file_name.alias("file_name"),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("content"),
    )
