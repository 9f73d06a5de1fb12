"""End-to-end CLI tests, from raw input files to printed reports."""

import pytest

from meterhouse.cli import main
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("meterhouse.cli.open_session", lambda: spark)

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_builds_reports_from_raw_files(spark, run, tmp_path):
    source_dir = tmp_path / "delivery"
    root = tmp_path / "warehouse"
    source_dir.mkdir()
    (source_dir / "rooms.csv").write_text(
        "room_id,floor_number,square_footage\nR1,0,90\n"
    )
    (source_dir / "devices.csv").write_text("device_id,room_id\nD1,R1\n")
    (source_dir / "telemetry_readings.json").write_text(
        '[{"device_id": "D1", "timestamp": "2026-01-01T10:15:00Z", "metric_type": "Power_Usage", "metric_value": 0.25}]'
    )

    run("refresh", root, "--source", source_dir, "--strict")
    assert "reports.metrics_inventory" in run("show", root)
    assert "0.25" in run("show", root, "reports.chart_trend")
    run("run", "build_star_schema", root, "--output", tmp_path / "counts")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "counts")), [(0, 1, 1)])
    run("compact", root, "quality.unreadable_values")
    assert len(run("superseded", root).splitlines()) == 4
    spark.sql("SELECT 'C1' AS customer_id").write.parquet(str(tmp_path / "leavers"))
    assert "|analytics|fact_telemetry_hourly|1|1|" in run(
        "erase", root, tmp_path / "leavers"
    ).replace(" ", "")


def test_lists_jobs_with_descriptions(run):
    assert "Thermometers that keep reporting exactly the same value." in run("jobs")


def test_failures_print_error_and_return_nonzero_exit_status(run, tmp_path):
    assert "is missing" in run(
        "refresh", tmp_path, "--source", tmp_path / "nowhere", status=1
    )
    assert "needs a source" in run("refresh", tmp_path, status=1)
    assert "takes no --strict" in run(
        "run", "hourly_trend", tmp_path, "--strict", status=1
    )
