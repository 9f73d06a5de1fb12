"""Test warehouse tables, catalog registration and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from meterhouse.errors import MissingInputError
from meterhouse.sources.periods import build_partition_filter
from meterhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from meterhouse.streaming.tables import COMPACTION_THRESHOLD, StreamTable
from tests.building import create_dataframe, stopped_before_publishing
from tests.comparing import assert_rows_equal, assert_results_equal, at

MONDAY = at("2026-03-02 23:59")
TUESDAY = at("2026-03-03 00:00")


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, "id string, time timestamp", values)


@pytest.fixture
def keyed(warehouse):
    return warehouse.table("core.things", key=["id"], day_of="time")


def test_reading_missing_table_raises(keyed):
    assert not keyed.exists()
    with pytest.raises(MissingInputError):
        keyed.read()


def test_interrupted_replace_preserves_existing_rows(keyed, rows):
    keyed.replace(rows(("a", MONDAY)))
    with stopped_before_publishing("core.things"):
        keyed.replace(rows(("b", MONDAY)))
    assert_rows_equal(keyed.read(), [("a", MONDAY)])
    keyed.replace(keyed.read().union(rows(("c", None))))
    assert_rows_equal(keyed.read(), [("a", MONDAY), ("c", None)])
    assert keyed.superseded_folders() == [keyed.path_of(1), keyed.path_of(2)]


def test_upsert_replaces_all_rows_for_key_across_partitions(keyed, rows):
    keyed.replace(
        rows(("a", MONDAY), ("a", MONDAY), ("b", MONDAY), ("b", MONDAY), (None, MONDAY))
    )
    keyed.upsert(rows(("a", MONDAY), (None, None)))
    keyed.upsert(rows(("a", TUESDAY)))
    assert_rows_equal(
        keyed.read(), [("a", TUESDAY), ("b", MONDAY), ("b", MONDAY), (None, None)]
    )
    assert_rows_equal(
        keyed.read(build_partition_filter(rows(("", MONDAY), ("", None)), "time")),
        [*[("b", MONDAY)] * 2, (None, None)],
    )
    assert_rows_equal(
        keyed.read(build_partition_filter(rows(("", TUESDAY)), "time", seconds=60)),
        [("a", TUESDAY)],
    )
    assert_rows_equal(keyed.read(build_partition_filter(rows(), "time")), [])


def test_filtered_read_prunes_other_partitions(warehouse, rows):
    table = warehouse.table("live.things", day_of="time")
    table.append(rows(("a", MONDAY), ("b", TUESDAY)))
    (pruned_file,) = Path(table.path_of(1)).glob("*2026-03-03/*.parquet")
    pruned_file.write_bytes(b"spoiled for the test")
    assert_rows_equal(
        table.read(build_partition_filter(rows(("", MONDAY)), "time")), [("a", MONDAY)]
    )


def test_replayed_append_is_idempotent_after_compaction(warehouse, rows):
    table = warehouse.table("live.things")
    table.append(rows(("a", MONDAY)), "batch-0")
    table.append(rows(("a", MONDAY)), "batch-1")
    table.compact()
    assert_rows_equal(table.append(rows(("other", None)), "batch-1"), [("a", MONDAY)])
    assert_rows_equal(table.read(), [("a", MONDAY)] * 2)
    assert table.superseded_folders() == [table.path_of(1)]


def test_tombstones_survive_compaction_and_are_hidden_from_catalog(
    spark, warehouse, keyed, rows
):
    keyed.replace(rows(("a", MONDAY), ("b", MONDAY), ("c", MONDAY)))
    keyed.upsert(rows(("a", TUESDAY)), instead_of=keyed.read().where("id < 'c'"))
    warehouse.table("analytics.nothing", day_of="time").replace(rows())
    keyed.compact()
    assert warehouse.register_in_catalog("test_") == [
        "test_core.things",
        "test_analytics.nothing",
    ]
    assert len(keyed.live_writes()) == 1
    assert keyed.read(with_deleted=True).count() == 3
    assert_rows_equal(
        spark.sql("SELECT * FROM test_core.things"), [("a", TUESDAY), ("c", MONDAY)]
    )
    assert spark.table("test_analytics.nothing").dtypes == [
        ("id", "string"),
        ("time", "timestamp"),
    ]


def test_catalog_entry_reflects_every_write(spark, warehouse, keyed, rows):
    warehouse.register_in_catalog("following_")
    steps = [
        lambda: keyed.replace(
            rows(("a", MONDAY), ("b", MONDAY), (None, MONDAY), (None, None))
        ),
        lambda: keyed.upsert(rows(("a", TUESDAY), ("c", MONDAY))),
        lambda: keyed.upsert(rows(("c", None)), instead_of=rows(("b", MONDAY))),
        keyed.compact,
        lambda: keyed.upsert(rows()),
        lambda: keyed.replace(rows(("d", MONDAY))),
    ]
    for step in steps:
        step()
        assert_results_equal(spark.table("following_core.things"), keyed.read())


def test_stream_table_auto_compaction_preserves_rows(warehouse, rows):
    table = StreamTable(warehouse, "live.things", ["id", "time"], "time")
    expected = {}
    for batch in range(18):
        key, deleted_key = (str(batch % 3), MONDAY if batch % 5 else TUESDAY), (
            str(batch % 4),
            MONDAY,
        )
        table.upsert(
            rows(key).selectExpr("*", f"{batch} AS batch"),
            f"batch-{batch}",
            instead_of=rows(deleted_key),
        )
        expected.pop(deleted_key, None)
        expected[key] = batch
    assert_rows_equal(
        warehouse.read("live.things"),
        [(*key, batch) for key, batch in expected.items()],
    )
    assert len(warehouse.open("live.things").parts()) < 2 * COMPACTION_THRESHOLD
    assert table.path_of(1) in table.superseded_folders()


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    def input_files_exist(df):
        return [Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles()]

    outer_df = materialize(rows(("a", MONDAY)))
    with scratch_scope(spark):
        scoped_df = materialize(outer_df)
        assert_rows_equal(scoped_df, [("a", MONDAY)])
    assert (input_files_exist(outer_df), input_files_exist(scoped_df)) == (
        [True],
        [False],
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
