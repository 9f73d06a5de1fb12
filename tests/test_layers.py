"""Test loading, validation and restart behavior of the persisted warehouse layers."""

import json
from pathlib import Path

import pytest

from meterhouse.definitions import build_definition_query
from meterhouse.errors import MissingInputError, RejectedDataError
from meterhouse.jobs import discover_jobs
from meterhouse.model.cleaning import clean
from meterhouse.plans.layers import core, star
from meterhouse.plans.layers.refresh import build_layers, run_layers
from meterhouse.plans.quality import integrity, validation
from meterhouse.plans.reports import trends
from meterhouse.sources.warehouse import MAIN_LAYERS, Warehouse
from tests.building import (
    device,
    create_dataframe,
    reading,
    room,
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


def test_hourly_facts_match_hand_computed_values(spark, tmp_path):
    metrics = [
        ("Temperature", "20.00"),
        ("Temperature ", "20.01"),
        ("Motion_Detected", "1"),
        ("Motion_Detected", "1"),
    ]
    source = write_source(
        tmp_path,
        stg_telemetry_readings=[
            *(
                reading("D1", "2024-01-07T10:59:59Z", *metric)
                for metric in [*metrics, ("Humidity", "40")]
            ),
            reading(
                "D1", "2024-01-07T12:00:00+01:00", value="0.000025", reading_id=None
            ),
            reading("D1", "None", "Temperature", "-1.005"),
            reading("D2", "2024-01-07T10:00:00Z"),
        ],
        stg_devices=[device("D1", "R1"), device("D2", "unlisted")],
        stg_rooms=[room("R1"), room("R1")],
    )
    facts_df = star.fact_telemetry_hourly(spark, source)
    assert_rows_equal(
        facts_df.drop("fact_key"),
        [
            ("D1", "R1", at("2024-01-07 10:00"), 10, 0, 10, 20.01, None, 1.0),
            ("D1", "R1", at("2024-01-07 11:00"), 11, 0, 0, None, 0.0001, None),
            ("D1", "R1", None, None, None, 2, -1.01, None, None),
        ],
    )
    assert facts_df.where("fact_key = md5('D1_2024-01-07 10:00:00+00')").count() == 1


def test_trend_averages_device_means_and_is_written_in_order(
    spark, warehouse, tmp_path
):
    temperatures = [("D1", "10", "10")] * 3 + [("D2", "10", "20"), ("D2", "13", "30")]
    source = write_source(
        tmp_path,
        stg_telemetry_readings=[
            reading(d, f"2024-01-07 {h}:00", "Temperature", v)
            for d, h, v in temperatures
        ],
        stg_devices=[device("D1", "R1"), device("D2", "R1")],
        stg_rooms=[room("R1")],
    )
    trends.chart_report(spark, source, warehouse.root.path)
    assert collect_rows(
        warehouse.read("reports.chart_trend").select("average_temp")
    ) == [(15,), (20,), (25,), (30,)]


def test_lenient_load_reports_parse_errors_but_not_unresolved_alerts(
    spark, warehouse, tmp_path, caplog
):
    alerts = [
        ("A", "D", "2026-01-01", "E", "Info", resolved_at)
        for resolved_at in (None, "", "None", "none", "pending")
    ]
    source = write_source(
        tmp_path, stg_device_alert_logs=alerts, stg_rooms=[room("R1", area=None)]
    )
    core.build_core(spark, source, warehouse.root.path)
    parse_errors_df = warehouse.read(core.PARSE_ERROR_COUNTS).where("fault_count > 0")
    assert_rows_equal(
        parse_errors_df,
        [
            ("device_alert_logs", "resolved_at", 2, "pending"),
            ("rooms", "square_footage", 1, None),
        ],
    )
    assert "device_alert_logs.resolved_at: 2 values" in caplog.text


def test_strict_load_fails_only_on_blocking_errors(spark, warehouse, tmp_path):
    invalid_readings = [reading("D1", "2026-01-01", value="junk")]
    non_blocking_source = write_source(
        tmp_path / "harmless",
        stg_telemetry_readings=invalid_readings,
        stg_rooms=[room("R1")],
    )
    blocking_source = write_source(
        tmp_path / "blocking",
        stg_telemetry_readings=invalid_readings,
        stg_rooms=[room("R2", area="1.5")],
    )
    core.build_core(spark, non_blocking_source, warehouse.root.path, strict=True)
    with pytest.raises(RejectedDataError, match="stg_rooms"):
        core.build_core(spark, blocking_source, warehouse.root.path, strict=True)

    assert_rows_equal(warehouse.read("core.rooms").select("room_id"), [("R1",)])
    validation_df = warehouse.read(validation.VALIDATION_RESULTS).where(
        "faulty_rows > 0"
    )
    assert_rows_equal(
        validation_df,
        [("stg_rooms", 1, 1, "fail"), ("stg_telemetry_readings", 1, 0, "pass")],
    )
    quarantined_row = (
        warehouse.read(validation.QUARANTINE).where("table_name = 'stg_rooms'").first()
    )
    assert json.loads(quarantined_row.record)["room_id"] == "R2"
    assert quarantined_row.faults == [
        ("square_footage", "1.5", True, "no readable integer")
    ]


def test_strict_cleaning_fails_on_first_blocking_error(spark):
    def clean_resolved_at(*values):
        staged_df = create_dataframe(
            spark, "resolved_at string", [(value,) for value in values]
        )
        return collect_rows(clean(staged_df, "device_alert_logs", strict=True))

    assert clean_resolved_at("None", "", None, "2026-01-01") == [
        (None,),
        (None,),
        (None,),
        (at("2026-01-01"),),
    ]
    with pytest.raises(Exception, match="unreadable value: pending"):
        clean_resolved_at("pending")


def test_core_load_fails_on_missing_staging_table_or_column(spark, warehouse):
    warehouse.create_layer("staging")
    with pytest.raises(MissingInputError, match="stg_customers"):
        core.build_core(spark, warehouse.root.path)
    warehouse.staged("customers").replace(spark.sql("SELECT 'C1' AS customer_id"))
    with pytest.raises(MissingInputError, match="signup_date"):
        core.build_core(spark, warehouse.root.path)
    assert warehouse.table_names(["core"]) == []


def test_dropped_readings_are_quarantined(spark, warehouse, awkward_source):
    totals_df = integrity.reconcile_readings(spark, awkward_source, warehouse.root.path)
    dropped_counts_df = (
        totals_df.where("outcome LIKE 'unknown%'")
        .groupBy("outcome")
        .sum("reading_rows")
    )
    assert dropped_counts_df.count() == 2
    assert_rows_equal(
        warehouse.read(integrity.DROPPED_READINGS).groupBy("outcome").count(),
        collect_rows(dropped_counts_df),
    )


def test_run_resumed_after_failure_in_each_layer_matches_uninterrupted_run(
    spark, warehouse, sample_data
):
    source = str(sample_data / "sf0.01")
    baseline_warehouse = Warehouse(spark)
    run_layers(baseline_warehouse, source)
    for table in (
        "staging.stg_rooms",
        "core.devices",
        "analytics.fact_telemetry_hourly",
        "reports.chart_trend",
    ):
        with stopped_before_publishing(table):
            run_layers(warehouse, source, run_id="night-1")
    assert run_layers(warehouse, source, run_id="night-1") == ["reports"]
    assert run_layers(warehouse, source, run_id="night-1") == []

    names = baseline_warehouse.table_names([*MAIN_LAYERS, "reports"])
    assert len(names) == 9 + 9 + 3 + 5
    for name in names:
        assert_results_equal(warehouse.read(name), baseline_warehouse.read(name))


@pytest.fixture(scope="module")
def built(spark, awkward_source, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    build_layers(spark, awkward_source, str(root))
    return root


@pytest.mark.parametrize(
    ("name", "layers"),
    [
        ("build_core", ["staging"]),
        ("build_star_schema", ["core"]),
        ("metrics_report", ["core"]),
        ("chart_report", ["core", "analytics"]),
        ("property_daily_summary", ["analytics"]),
        ("warehouse_counts", ["analytics"]),
        ("energy_cost_by_tariff", ["staging", "core"]),
    ],
)
def test_jobs_run_from_persisted_layers_only(
    spark, built, awkward_source, tmp_path, name, layers
):
    for layer in layers:
        Path(tmp_path, layer).symlink_to(built / layer)
    assert_results_equal(
        discover_jobs()[name](spark, str(tmp_path)),
        run_sql(awkward_source, build_definition_query(name)),
    )
