"""Test shuffle volume and task parallelism of the jobs that process readings. All readings are synthetic."""

import json
import random
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterhouse.jobs import discover_jobs
from meterhouse.model import star
from meterhouse.model.fleet import open_fleet
from meterhouse.operators import sieve
from meterhouse.plans.changes.readings import merge_feed
from meterhouse.schemas import READINGS
from meterhouse.sources import sizing
from meterhouse.sources.scratch import materialize
from tests.building import (
    get_shuffle_bytes_written,
    device,
    create_dataframe,
    reading,
    room,
    get_read_and_shuffle_row_counts,
    settings,
    write_source,
)
from tests.comparing import assert_rows_equal, assert_results_equal, at

JOBS = discover_jobs()
READING_COUNT, DEVICE_COUNT = 40_000, 50


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write temperature readings at three-minute intervals to a file with many row groups, plus 20 feed corrections."""
    timestamps = [
        str(at("2026-01-01") + timedelta(minutes=3 * (i // DEVICE_COUNT)))
        for i in range(READING_COUNT)
    ]
    readings = [
        reading(
            f"D{i % DEVICE_COUNT}", timestamp, "Temperature", str(i // 1000), f"r{i}"
        )
        for i, timestamp in enumerate(timestamps)
    ]
    corrections = [
        {"reading_id": row[0], "device_id": row[1], "timestamp": row[2]}
        for row in readings[::2000]
    ]
    source_dir = write_source(
        tmp_path_factory.mktemp("thermometers"),
        stg_telemetry_readings=readings,
        stg_customers=[("C1", *[None] * 5, "Closed")],
        stg_properties=[("P1", "C1", *[None] * 5)],
        stg_rooms=[room(f"R{i}", f"P{i}") for i in range(DEVICE_COUNT)],
        stg_devices=[device(f"D{i}", f"R{i}") for i in range(DEVICE_COUNT)],
        telemetry_feed=[
            (i, at("2026-02-01"), json.dumps(correction))
            for i, correction in enumerate(corrections)
        ],
    )
    (file,) = Path(source_dir, "stg_telemetry_readings.parquet").iterdir()
    pq.write_table(pq.read_table(file), file, row_group_size=1000)
    return source_dir


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Treat every key set as too large to broadcast."""
    monkeypatch.setattr(sieve, "MIN_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def eight_scans(source, monkeypatch):
    """Set the per-task scan size to one eighth of the readings file."""
    (file,) = Path(source, "stg_telemetry_readings.parquet").iterdir()
    monkeypatch.setattr(sizing, "SCAN_BYTES", file.stat().st_size // 8)


@pytest.fixture
def tasks_of(spark, eight_scans, monkeypatch):
    """Yield a function that runs an action with small partition limits and returns each stage's completed task count."""
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 1)
    monkeypatch.setattr(sizing, "SHUFFLE_ROWS", READING_COUNT // 20)
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex

    def run_and_count_tasks(action):
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        ):
            action()
        tracker = sc.statusTracker()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(job_group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return [
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        ]

    yield run_and_count_tasks
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("slots", [1, sieve.MAX_SLOTS])
def test_semi_and_anti_joins_are_exact_despite_hash_collisions(
    spark, without_broadcasts, monkeypatch, slots
):
    monkeypatch.setattr(sieve, "MAX_SLOTS", slots)
    rows = [
        (name, number) for name in ("a", "", None) for number in (None, *range(200))
    ] * 2
    keys = rows[::3]
    dfs = [
        create_dataframe(spark, "name string, number int", data)
        for data in (rows, keys)
    ]
    assert_rows_equal(sieve.semi_join_keys(*dfs), [row for row in rows if row in keys])
    assert_rows_equal(
        sieve.anti_join_keys(*dfs), [row for row in rows if row not in keys]
    )


def test_bounded_tasks_keeps_stricter_session_limits_and_restores_conf_on_outermost_exit(
    spark,
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2MB"}):
        original_conf = spark.conf.getAll
        with sizing.bounded_tasks(spark, 100 * sizing.SHUFFLE_ROWS):
            with sizing.bounded_tasks(spark):
                assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
                    2 << 20
                )
            assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
        assert spark.conf.getAll == original_conf


def test_overwrite_facts_does_not_shuffle_fact_keys(spark, source, warehouse):
    facts_df = materialize(open_fleet(spark, source).facts())
    shuffle_bytes_before = get_shuffle_bytes_written(spark)
    stored_df = star.overwrite_facts(warehouse.facts(), facts_df, "")
    assert (
        get_shuffle_bytes_written(spark) - shuffle_bytes_before
        < len(facts_df.first().fact_key) * facts_df.count()
    )
    assert_results_equal(stored_df, facts_df)


def test_incremental_refresh_shuffles_only_readings_in_affected_hours(
    spark, source, without_broadcasts
):
    shuffle_rows_before = get_read_and_shuffle_row_counts(spark)[1]
    facts = JOBS["refresh_fact_incremental"](spark, source).collect()
    assert sum(fact.total_readings_sent for fact in facts) == READING_COUNT
    assert (
        get_read_and_shuffle_row_counts(spark)[1] - shuffle_rows_before
        < READING_COUNT / 2
    )


def test_merge_does_not_shuffle_unchanged_readings(spark, source, without_broadcasts):
    shuffle_rows_before = get_read_and_shuffle_row_counts(spark)[1]
    origin_counts_df = (
        JOBS["merge_feed_readings"](spark, source).groupBy("origin").count()
    )
    assert_rows_equal(
        origin_counts_df, [("staged", READING_COUNT - 20), ("updated", 20)]
    )
    assert (
        get_read_and_shuffle_row_counts(spark)[1] - shuffle_rows_before
        < READING_COUNT / 10
    )


def test_merge_shuffles_only_ids_of_new_readings(spark, tmp_path, without_broadcasts):
    # Use long, random unit strings so that shuffling full rows would show up in the shuffle metrics.
    units = [random.Random(seed).randbytes(500).hex() for seed in range(2000)]
    upserts = [*enumerate(units), (0, "corrected"), (1, "sent again")]
    payloads = [
        json.dumps({"reading_id": f"r{i}", "unit_of_measure": unit})
        for i, unit in upserts
    ]
    fleet = open_fleet(
        spark,
        write_source(
            tmp_path, stg_telemetry_readings=[reading("D1", None, reading_id="r0")]
        ),
    )
    readings_table = fleet.warehouse.core(READINGS)
    readings_table.replace(fleet.core(READINGS))
    messages = [(i, at("2026-02-01"), payload) for i, payload in enumerate(payloads)]
    shuffle_bytes_before = get_shuffle_bytes_written(spark)
    merge_feed(
        create_dataframe(
            spark, "message_id long, received_at timestamp, payload string", messages
        ),
        fleet.warehouse,
    )
    assert (
        get_shuffle_bytes_written(spark) - shuffle_bytes_before
        < sum(map(len, units)) / 2
    )
    expected = [
        (f"r{i}", unit, "inserted" if i else "updated")
        for i, unit in dict(upserts).items()
    ]
    assert_rows_equal(
        readings_table.read().select("reading_id", "unit_of_measure", "origin"),
        expected,
    )


def test_stuck_sensor_runs_task_count_scales_with_input_size(spark, source, tasks_of):
    assert (
        max(tasks_of(lambda: JOBS["stuck_sensor_runs"](spark, source).collect())) >= 16
    )


def test_erasure_does_not_shuffle_retained_readings(spark, source, without_broadcasts):
    shuffle_rows_before = get_read_and_shuffle_row_counts(spark)[1]
    counts_df = JOBS["erase_closed_accounts"](spark, source).where(
        "table_name = 'telemetry_readings'"
    )
    assert_rows_equal(
        counts_df.select("rows_after"),
        [(READING_COUNT - READING_COUNT // DEVICE_COUNT,)],
    )
    assert (
        get_read_and_shuffle_row_counts(spark)[1] - shuffle_rows_before
        < READING_COUNT / 2
    )


def test_profile_staging_task_count_scales_with_input_size(spark, source, tasks_of):
    assert max(tasks_of(lambda: JOBS["profile_staging"](spark, source).collect())) >= 20


def test_deduplication_and_partitioning_by_day_share_one_shuffle(
    spark, source, monkeypatch
):
    monkeypatch.setattr(sizing, "SHUFFLE_ROWS", READING_COUNT // 4)
    shuffle_rows_before = get_read_and_shuffle_row_counts(spark)[1]
    assert JOBS["stream_dedupe_readings"](spark, source).count() == READING_COUNT
    assert (
        get_read_and_shuffle_row_counts(spark)[1] - shuffle_rows_before
        < 1.1 * READING_COUNT
    )


def test_clean_telemetry_splits_large_file_across_tasks(spark, source, eight_scans):
    files = JOBS["clean_telemetry"](spark, source).inputFiles()
    row_counts = [
        pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
    ]
    assert sum(row_counts) == READING_COUNT
    assert max(row_counts) <= READING_COUNT / 4


def test_build_layers_splits_large_file_across_tasks(
    spark, source, warehouse, eight_scans
):
    JOBS["build_layers"](spark, source, warehouse.root.path)
    for table_name in ("staging.stg_telemetry_readings", "core.telemetry_readings"):
        row_counts = [
            pq.read_metadata(file.removeprefix("file://")).num_rows
            for file in warehouse.read(table_name).inputFiles()
        ]
        assert sum(row_counts) == READING_COUNT
        assert max(row_counts) <= READING_COUNT / 4


def test_build_layers_fact_aggregation_task_count_scales_with_input_size(
    spark, source, tasks_of
):
    assert max(tasks_of(lambda: JOBS["build_layers"](spark, source))) >= 20


def test_reading_before_alert_task_count_scales_with_input_size(
    spark, source, tasks_of
):
    assert (
        max(tasks_of(lambda: JOBS["reading_before_alert"](spark, source).collect()))
        >= 18
    )
