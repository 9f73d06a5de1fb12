"""Tests that merges produce the same tables regardless of batching, batch order and interruptions."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from meterhouse.definitions import build_definition_query
from meterhouse.plans.changes import readings
from meterhouse.plans.changes.devices import apply_device_changes, device_history
from meterhouse.plans.health.firmware import firmware_patch_exposure
from meterhouse.plans.layers.core import clean_telemetry
from meterhouse.plans.layers.refresh import build_layers
from meterhouse.plans.layers.star import fact_telemetry_hourly
from meterhouse.schemas import TABLE_COLUMNS, READINGS
from meterhouse.streaming.readings import stream_fact_hourly
from tests import awkward
from tests.building import (
    append_source_file,
    device,
    reading,
    room,
    generate_rounding_ties,
    stopped_before_publishing,
    write_source,
)
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    at,
    collect_rows,
    run_sql,
)


def message(message_id, *args, **kwargs):
    return (
        message_id,
        at("2026-01-02"),
        json.dumps(
            dict(zip(TABLE_COLUMNS[READINGS], reading(*args, **kwargs), strict=True))
        ),
    )


def test_feed_merge_handles_out_of_order_batches_and_interruptions(
    spark, warehouse, tmp_path
):
    tables = awkward.tables()
    feed = tables.pop("telemetry_feed")
    source = write_source(tmp_path, **tables)
    root = warehouse.root.path
    readings.refresh_fact_incremental(spark, source, root)
    failure_points = [
        "core.telemetry_readings",
        readings.APPLIED_MESSAGES,
        "analytics.fact_telemetry_hourly",
    ]
    for i, table in enumerate(failure_points):
        append_source_file(source, "telemetry_feed", feed[i :: len(failure_points)])
        with stopped_before_publishing(table):
            readings.refresh_fact_incremental(spark, source, root)

    for job in (readings.refresh_fact_incremental, readings.merge_feed_readings):
        assert_results_equal(
            job(spark, source, root),
            run_sql(source, build_definition_query(job.__name__)),
        )
    assert [write.kind for write in warehouse.facts().writes()] == ["replace", "upsert"]
    assert_rows_equal(
        warehouse.read(readings.APPLIED_MESSAGES).select("message_id"),
        [row[:1] for row in feed],
    )
    invalid_messages_sql = f"SELECT message_id FROM ({build_definition_query('decoded_feed')}) WHERE reading_id IS NULL"
    assert_results_equal(
        warehouse.read(readings.INVALID_MESSAGES).select("message_id"),
        run_sql(source, invalid_messages_sql),
    )


@pytest.fixture
def corrected(tmp_path):
    """Write a source with two staged readings and a feed correction that moves the 10:00 one to the next day."""
    return write_source(
        tmp_path,
        stg_telemetry_readings=[
            reading("D1", "2026-01-01 10:00"),
            reading("D1", "2026-01-01 11:00", reading_id="s"),
        ],
        stg_devices=[device("D1", "R1")],
        stg_rooms=[room("R1")],
        telemetry_feed=[message(1, "D1", "2026-01-02 12:00", value="2")],
    )


def test_upserts_only_affected_hours(spark, warehouse, corrected):
    for _ in range(2):
        facts_df = readings.refresh_fact_incremental(
            spark, corrected, warehouse.root.path
        )
        assert_rows_equal(
            facts_df.select("hour_of_day", "total_power_kwh"), [(11, 1.0), (12, 2.0)]
        )
    _, upsert = warehouse.facts().writes()
    upserted_df = warehouse.facts().read_writes([upsert]).select("event_hour")
    assert_rows_equal(
        upserted_df, [(at("2026-01-01 10:00"),), (at("2026-01-02 12:00"),)]
    )

    append_source_file(
        corrected, "telemetry_feed", [message(2, "D1", "None", value="3")]
    )
    facts_df = readings.refresh_fact_incremental(spark, corrected, warehouse.root.path)
    assert_rows_equal(
        facts_df.select("hour_of_day", "total_power_kwh"), [(11, 1.0), (None, 3.0)]
    )


def test_prior_build_and_compaction_do_not_force_rebuild(spark, warehouse, corrected):
    fact_telemetry_hourly(spark, corrected, warehouse.root.path)
    readings.refresh_fact_incremental(spark, corrected, warehouse.root.path)
    for name in warehouse.table_names():
        warehouse.open(name).compact()
    append_source_file(
        corrected,
        "telemetry_feed",
        [message(2, "D1", "2026-01-03 13:00", reading_id="t")],
    )
    facts_df = readings.refresh_fact_incremental(spark, corrected, warehouse.root.path)

    assert_rows_equal(
        facts_df.select("hour_of_day", "total_power_kwh"),
        [(11, 1.0), (12, 2.0), (13, 1.0)],
    )
    writes = warehouse.facts().writes()
    assert [write.kind for write in writes] == [
        "replace",
        "upsert",
        "compact",
        "upsert",
    ]
    assert_rows_equal(
        warehouse.facts().read_writes(writes[-1:]).select("hour_of_day"), [(13,)]
    )
    assert_rows_equal(
        warehouse.read(readings.APPLIED_MESSAGES).select("message_id"), [(1,), (2,)]
    )


def test_rebuilds_facts_derived_from_stale_readings(spark, warehouse, corrected):
    fact_telemetry_hourly(spark, corrected, warehouse.root.path)
    append_source_file(
        corrected,
        "stg_telemetry_readings",
        [reading("D1", "2026-01-01 05:00", reading_id="u")],
    )
    facts_df = readings.refresh_fact_incremental(spark, corrected, warehouse.root.path)
    assert_rows_equal(facts_df.select("hour_of_day"), [(5,), (11,), (12,)])


def test_ties_round_consistently_in_batch_incremental_and_streaming_modes(
    spark, tmp_path
):
    values_by_device = {
        f"D{i}": values for i, values in enumerate(generate_rounding_ties())
    }
    dimension_tables = {
        "stg_devices": [device(device_id, "R1") for device_id in values_by_device],
        "stg_rooms": [room("R1")],
    }
    measurements = [
        (device_id, metric, f"{value:f}")
        for device_id in values_by_device
        for metric in ("Temperature", "Power_Usage")
        for value in values_by_device[device_id]
    ]
    rows = [
        (device_id, "2026-01-01", metric, value, str(i))
        for i, (device_id, metric, value) in enumerate(measurements)
    ]
    feed = [message(message_id, *row) for message_id, row in enumerate(rows[1::2])]
    source = write_source(
        tmp_path,
        **dimension_tables,
        stg_telemetry_readings=[reading(*row) for row in rows[::2]],
        telemetry_feed=feed,
    )

    incremental_df = readings.refresh_fact_incremental(spark, source)
    stream_fact_hourly(spark, source, str(tmp_path / "streamed"))
    append_source_file(
        source, "stg_telemetry_readings", [reading(*row) for row in rows[1::2]]
    )

    def round_half_up(value, step):
        return float(value.quantize(Decimal(step), ROUND_HALF_UP))

    expected = {
        (
            device_id,
            round_half_up(sum(values) / 4, "0.01"),
            round_half_up(sum(values), "0.0001"),
        )
        for device_id, values in values_by_device.items()
    }
    assert ("D0", 0.2, 0.8115) in expected
    for facts_df in (
        incremental_df,
        stream_fact_hourly(spark, source, str(tmp_path / "streamed")),
        fact_telemetry_hourly(spark, source),
    ):
        assert (
            set(
                collect_rows(
                    facts_df.select("device_id", "avg_temperature_c", "total_power_kwh")
                )
            )
            == expected
        )


def test_warehouse_reports_reflect_merged_device_changes(spark, warehouse, tmp_path):
    upgrade = (1, at("2026-02-01"), "upsert", "D1", "R1", "F2", *[None] * 4)
    source = write_source(
        tmp_path,
        stg_devices=[
            (device_id, "R1", "F1", *[None] * 4) for device_id in ("D1", "D2", "D3")
        ],
        stg_firmware_releases=[
            ("F1", "1", "2025-01-01", None, "false"),
            ("F2", "2", "2026-01-01", None, "true"),
        ],
        device_changes=[upgrade, (2, at("2026-02-01"), "delete", "D3", *[None] * 6)],
    )
    root = warehouse.root.path
    build_layers(spark, source, root)
    apply_device_changes(spark, source, root)
    for _ in range(2):
        assert_rows_equal(
            firmware_patch_exposure(spark, root).select("device_id", "status"),
            [("D1", "current"), ("D2", "exposed")],
        )
        warehouse.core("devices").compact()
    append_source_file(root, "device_changes", [upgrade])
    assert_rows_equal(
        device_history(spark, root).where("device_id = 'D1'").select("firmware_id"),
        [("F1",), ("F2",)],
    )


def test_reapplies_feed_after_readings_rebuild(spark, warehouse, corrected):
    readings.refresh_fact_incremental(spark, corrected, warehouse.root.path)
    clean_telemetry(spark, corrected, warehouse.root.path)
    facts_df = readings.refresh_fact_incremental(spark, corrected, warehouse.root.path)
    assert_rows_equal(
        facts_df.select("hour_of_day", "total_power_kwh"), [(11, 1.0), (12, 2.0)]
    )


def test_stale_device_changes_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, warehouse, tmp_path
):
    tables = awkward.tables()
    changes_desc = sorted(
        tables.pop("device_changes"), key=lambda change: change[1], reverse=True
    )
    source = write_source(tmp_path, **tables, device_changes=changes_desc[:60])
    root = warehouse.root.path
    apply_device_changes(spark, source, root)
    warehouse.core("devices").compact()
    append_source_file(source, "device_changes", changes_desc[60:])
    with stopped_before_publishing("core.devices"):
        apply_device_changes(spark, source, root)

    stale_source = write_source(tmp_path / "older", device_changes=changes_desc[60:])
    assert_results_equal(
        apply_device_changes(spark, stale_source, root),
        run_sql(source, build_definition_query("apply_device_changes")),
    )
