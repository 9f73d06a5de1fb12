"""Test that streaming results match their SQL definitions regardless of batch boundaries and restarts."""

import json
from datetime import timedelta
from functools import partial

import pytest

from meterhouse.definitions import build_definition_query
from meterhouse.jobs import discover_jobs
from meterhouse.parallel import run_concurrently
from meterhouse.sources.inputs import read_input_stream
from meterhouse.streaming import alerts, feed, occupancy, readings
from tests import awkward
from tests.building import (
    append_source_file,
    device,
    reading,
    room,
    get_read_and_shuffle_row_counts,
    stopped_before_publishing,
    write_source,
)
from tests.comparing import assert_rows_equal, assert_results_equal, at, run_sql

READINGS = "stg_telemetry_readings"
ALERTS = "stg_device_alert_logs"
FEED = "telemetry_feed"

# Maps each job to its streaming inputs and the last table written in a micro-batch.
STREAMS = {
    "stream_ingest_feed": ([FEED], feed.REJECTED_MESSAGES),
    "stream_closed_hours": ([FEED], "live.open_hours"),
    "stream_fact_hourly": ([READINGS], readings.LIVE_FACTS),
    "stream_dedupe_readings": ([READINGS], readings.INVALID_TIMESTAMP_UNIQUE_READINGS),
    "stream_device_state": ([READINGS], readings.DEVICE_STATE),
    "stream_sliding_load": ([READINGS], readings.CITY_LOAD),
    "stream_occupancy_sessions": ([READINGS], occupancy.SESSIONS),
    "stream_open_alerts": ([ALERTS], alerts.ALERT_SUMMARY),
    "stream_alert_context": ([ALERTS, READINGS], alerts.ALERT_CONTEXTS),
}
# Streams that read their own previous output, grouped by the metric type that exercises them.
STATEFUL_STREAMS = {
    "Motion_Detected": [
        readings.stream_fact_hourly,
        readings.stream_dedupe_readings,
        occupancy.stream_occupancy_sessions,
    ],
    "Power_Usage": [
        readings.stream_device_state,
        readings.stream_sliding_load,
        alerts.stream_open_alerts,
        alerts.stream_alert_context,
    ],
}
QUARANTINE_TABLES = {
    "stream_fact_hourly": readings.INVALID_TIMESTAMP_FACT_READINGS,
    "stream_dedupe_readings": readings.INVALID_TIMESTAMP_UNIQUE_READINGS,
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_interrupted_batch(spark, warehouse, tmp_path, name):
    input_tables, last_table = STREAMS[name]
    job = discover_jobs()[name]
    tables = awkward.tables(seed=2)
    tables[FEED].sort(key=lambda message: message[1])
    streaming_inputs = {table: tables.pop(table) for table in input_tables}
    source = write_source(tmp_path, **tables)
    for batch in range(3):
        for table, rows in streaming_inputs.items():
            append_source_file(
                source,
                table,
                rows[len(rows) * batch // 3 : len(rows) * (batch + 1) // 3],
            )
        if batch == 1:
            with stopped_before_publishing(last_table):
                job(spark, source, warehouse.root.path)
        else:
            result = job(spark, source, warehouse.root.path)

    assert_results_equal(result, run_sql(source, build_definition_query(name)))
    if name in QUARANTINE_TABLES:
        null_timestamp_sql = f'SELECT reading_id FROM ({build_definition_query("clean_telemetry")}) WHERE "timestamp" IS NULL'
        assert_results_equal(
            warehouse.read(QUARANTINE_TABLES[name]).select("reading_id"),
            run_sql(source, null_timestamp_sql),
        )


@pytest.mark.parametrize("metric", STATEFUL_STREAMS)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, warehouse, tmp_path, metric
):
    jobs = STATEFUL_STREAMS[metric]
    devices = [device(f"D{i}", f"R{i}") for i in range(30)]
    rooms = [room(f"R{i}", f"P{i}") for i in range(30)]
    properties = [
        (f"P{i}", None, None, None, None, f"City {i}", None) for i in range(30)
    ]
    source = write_source(
        tmp_path, stg_devices=devices, stg_rooms=rooms, stg_properties=properties
    )
    read_counts = []
    for batch in range(32):
        now, reset_clock_time = (
            at(start) + timedelta(minutes=10 * batch)
            for start in ("2026-01-09 20:00", "2026-01-01")
        )
        events = [(row[0], now) for row in devices] + [
            ("D1", now - timedelta(hours=1)),
            ("D2", reset_clock_time),
        ]
        append_source_file(
            source,
            READINGS,
            [reading(device_id, str(time), metric) for device_id, time in events],
        )
        append_source_file(
            source,
            ALERTS,
            [
                ("A1", device_id, str(time), "E1", "Critical", None)
                for device_id, time in events
            ],
        )
        rows_read_before = get_read_and_shuffle_row_counts(spark)[0]
        results = run_concurrently(
            spark, [partial(job, spark, source, warehouse.root.path) for job in jobs]
        )
        read_counts.append(get_read_and_shuffle_row_counts(spark)[0] - rows_read_before)
    assert sum(read_counts[24:]) < 1.25 * sum(read_counts[8:16]), read_counts
    for job, result in zip(jobs, results, strict=True):
        assert_results_equal(
            result, run_sql(source, build_definition_query(job.__name__))
        )


def test_late_motion_event_merges_sessions_across_midnight(spark, warehouse, tmp_path):
    source = write_source(
        tmp_path, stg_devices=[device("D1", "R1"), device("D2", "R1")]
    )

    def process_motion_events(device_id, *times):
        append_source_file(
            source,
            READINGS,
            [
                reading(device_id, f"2026-01-{time}", "Motion_Detected")
                for time in times
            ],
        )
        return occupancy.stream_occupancy_sessions(spark, source, warehouse.root.path)

    assert (
        process_motion_events(
            "D1", "01 23:45", "01 23:59", "02 00:14", "02 00:44", "02 00:59:00.000001"
        ).count()
        == 3
    )
    assert_rows_equal(
        process_motion_events("D2", "02 00:29"),
        [
            ("R1", at("2026-01-01 23:45"), at("2026-01-02 00:44"), 5, 2),
            (
                "R1",
                at("2026-01-02 00:59:00.000001"),
                at("2026-01-02 00:59:00.000001"),
                1,
                1,
            ),
        ],
    )


def test_late_readings_do_not_update_closed_hours(spark, warehouse, tmp_path):
    source = write_source(tmp_path)

    def process_messages(*messages):
        rows = [
            (
                message_id,
                at(f"2026-01-01 {received_time}"),
                json.dumps(
                    {"device_id": "D1", "timestamp": f"2026-01-01 {event_time}"}
                ),
            )
            for message_id, received_time, event_time in messages
        ]
        append_source_file(source, FEED, rows)
        return feed.stream_closed_hours(spark, source, warehouse.root.path).select(
            "event_hour", "reading_count"
        )

    expected = [(at("2026-01-01 00:00"), 2)]
    assert_rows_equal(
        process_messages(
            (1, "00:10", "00:05"), (2, "00:20", "23:00"), (3, "02:59:59", "00:59")
        ),
        [],
    )
    assert_rows_equal(process_messages((4, "03:00", "00:30")), expected)
    assert_rows_equal(process_messages((5, "01:00", "00:40")), expected)
    assert_rows_equal(
        warehouse.read(feed.LATE_READINGS).select("message_id"), [(4,), (5,)]
    )


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    source = write_source(tmp_path)
    query = feed.start_feed_ingest(
        read_input_stream(spark, source, FEED, files_per_batch=1), warehouse, "1 second"
    )
    try:
        for message_id, payload in enumerate(['{"timestamp": "2026-01-01"}', "ping"]):
            append_source_file(source, FEED, [(message_id, at("2026-01-01"), payload)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        warehouse.read(feed.ACCEPTED_READINGS).select("message_id"), [(0,)]
    )
    assert_rows_equal(
        warehouse.read(feed.REJECTED_MESSAGES).select("status", "payload"),
        [("bad_payload", "ping")],
    )
