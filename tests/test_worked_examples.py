"""Test each job's edge cases against hand-calculated results."""

import json
from datetime import date, timedelta

import pytest

from meterhouse.jobs import discover_jobs
from tests.building import device, reading, room, write_source
from tests.comparing import assert_rows_equal, at

JOBS = discover_jobs()


def property_row(
    property_id,
    customer_id="C1",
    property_type="Flat",
    city="Leeds",
    postcode="LS1 1AA",
):
    return property_id, customer_id, " Home ", property_type, None, city, postcode


def invoice(invoice_id, start_day, end_day, customer_id="C1", amount="10"):
    return (
        invoice_id,
        customer_id,
        start_day and f"{start_day}/1/2026",
        end_day and f"{end_day}/1/2026",
        amount,
        "Settled",
    )


def change(change_id, time, device_id, room_id, operation="upsert"):
    return change_id, at(f"2026-01-01 {time}"), operation, *device(device_id, room_id)


def alert_row(alert_id, raised_at, resolved_at=None, device_id="D1", level="Info"):
    return (
        alert_id,
        device_id,
        f"2026-01-01 {raised_at}",
        "E1",
        level,
        resolved_at and f"2026-01-01 {resolved_at}",
    )


def device_with_firmware(device_id, firmware_id):
    return device_id, "R1", firmware_id, "plug", None, None, "Online"


def sent(device_id, time, metric="Power_Usage", value="1"):
    return reading(device_id, f"2026-01-01 {time}", metric, value)


def hourly_readings(device_id, values, metric="Power_Usage"):
    """Build one reading per hour starting at midnight, skipping `None` values."""
    values_by_time = {
        hour("00:00") + timedelta(hours=offset): value
        for offset, value in enumerate(values)
        if value is not None
    }
    return [
        reading(device_id, str(time), metric, str(value))
        for time, value in values_by_time.items()
    ]


def hour(time):
    return at(f"2026-01-01 {time}")


def day(day_of_month):
    return date(2026, 1, day_of_month)


ONE_HOME = {
    "stg_properties": [property_row("P1")],
    "stg_rooms": [room("R1")],
    "stg_devices": [device("D1", "R1")],
}
THREE_HOMES = {
    "stg_properties": [property_row(f"P{i}") for i in (1, 2, 3)],
    "stg_rooms": [room(f"R{i}", f"P{i}") for i in (1, 2, 3)],
    "stg_devices": [device(f"D{i}", f"R{i}") for i in (1, 2, 3)],
}
FIRMWARE_RELEASES = [
    ("F1", "1.0", "2026-01-01", None, "true"),
    ("F2", "1.1", "1/1/2026 23:00", None, "true"),
    ("F3", "1.2", "2/1/2026", None, "TRUE"),
    ("F3", "1.3", "2026-01-09", None, "true"),
    ("F4", "1.4", "2026-01-03", None, " true"),
    ("F5", "1.5", "soon", None, "true"),
]
DEVICE_CHANGES = [
    change(1, "09:00", "D1", "R1"),
    change(3, "10:30:20", "D1", "R3"),
    change(2, "10:30:20", "D1", "R2"),
    change(3, "10:30:20", "D1", "R3"),
    change(4, "11:00", "D1", None, "delete"),
    change(0, "12:00", "D1", "R3", "DELETE"),
    change(5, "09:00", "D2", None),
    change(6, "10:00", "D2", None),
    change(7, "10:00", "D3", None, "delete"),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_source(tmp_path / job_name, **tables)
    )


def test_device_history(run):
    result = run(
        "device_history",
        stg_devices=[device("D1", "R9"), device("D1", "R1")],
        device_changes=DEVICE_CHANGES,
    )
    assert_rows_equal(
        result.drop("firmware_id", "hardware_status"),
        [
            ("D1", 1, "R1", None, hour("10:30:20")),
            ("D1", 2, "R3", hour("10:30:20"), hour("11:00")),
            ("D1", 3, "R3", hour("12:00"), None),
            ("D2", 1, None, hour("09:00"), None),
        ],
    )


def test_room_hours_as_of(run):
    values_by_time = {
        "10:00": "1",
        "10:30:19.999999": "2",
        "10:30:20": "4",
        "10:59": "x",
        "11:00": "8",
        "12:00": "16",
    }
    readings = [
        reading(device_id, f"2026-01-01 {time}", value=value)
        for time, value in values_by_time.items()
        for device_id in ("D1", "D2")
    ]
    readings += [
        reading("D1", "2026-01-01 12:59", " Temperature ", value)
        for value in ("20", "20", "23")
    ]
    assert_rows_equal(
        run(
            "room_hours_as_of",
            **ONE_HOME,
            stg_telemetry_readings=readings,
            device_changes=DEVICE_CHANGES,
        ),
        [
            ("R1", hour("10:00"), 2, None, 3.0),
            ("R3", hour("10:00"), 2, None, 4.0),
            ("R3", hour("12:00"), 4, 21.0, 16.0),
        ],
    )


def test_audit_invoice_periods(run):
    periods = {
        "A": (1, 10),
        "B": (2, 3),
        "C": (10, 12),
        "D": (13, 13),
        "E": (15, 16),
        "F": (30, 14),
        "G": (None, 20),
    }
    invoices = [
        *(invoice(invoice_id, *period) for invoice_id, period in periods.items()),
        invoice("H", 9, 2, None),
        invoice("I", 5, 6, "C2"),
    ]
    assert_rows_equal(
        run("audit_invoice_periods", stg_invoices=invoices * 2),
        [
            ("B", "C1", day(2), day(3), "overlap", 2),
            ("C", "C1", day(10), day(12), "overlap", 1),
            ("E", "C1", day(15), day(16), "gap", 1),
            ("F", "C1", day(30), day(14), "reversed", 16),
        ],
    )


def test_invoice_metered_usage(run):
    values_by_time = {
        "01 23:59:59": "1",
        "02 00:00": "2",
        "05 00:30+01:00": "4",
        "05 00:00": "8",
    }
    readings = [
        reading("D1", f"2026-01-{time}", value=value)
        for time, value in values_by_time.items()
    ]
    invoices = [
        invoice("A", 2, 4),
        invoice("B", 4, 5, amount="£3"),
        invoice("C", 5, 1),
        invoice("D", 1, None),
    ]
    assert_rows_equal(
        run(
            "invoice_metered_usage",
            **ONE_HOME,
            stg_telemetry_readings=readings,
            stg_invoices=invoices,
        ),
        [
            ("A", "C1", day(2), day(4), 10.0, 2, 6.0),
            ("B", "C1", day(4), day(5), None, 2, 12.0),
            ("C", "C1", day(5), day(1), 10.0, 0, None),
            ("D", "C1", day(1), None, 10.0, 0, None),
        ],
    )


def test_open_alert_backlog(run):
    alert_events = [
        ("A", "09:59", "Info", None),
        ("A", "09:59", "Info", "11:00"),
        ("B", "12:00", None, "08:00"),
        ("C", "12:59", "Info", "13:00"),
    ]
    alerts = [
        (alert_id, "D1", f"2026-01-01 {start}", "E", level, end and f"2026-01-01 {end}")
        for alert_id, start, level, end in alert_events
    ]
    expected_counts = {
        "Info": [(1, 0, 1), (0, 0, 1), (0, 1, 0), (1, 0, 1)],
        None: [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 1, 0)],
    }
    assert_rows_equal(
        run("open_alert_backlog", stg_device_alert_logs=alerts),
        [
            (level, hour(f"{hour_of_day:02d}:00"), *row)
            for level, rows in expected_counts.items()
            for hour_of_day, row in enumerate(rows, 9)
        ],
    )


def test_energy_rollup_distinguishes_null_grouping_key_from_subtotal(run):
    result = run(
        "energy_rollup",
        stg_properties=[property_row("P1"), property_row("P2", city=None)],
        stg_rooms=[room("R1"), room("R2", "P2"), room("R3", "unlisted")],
        stg_devices=[device("D1", "R1"), device("D2", "R2", "hub"), device("D3", "R3")],
        stg_telemetry_readings=[
            *(reading(f"D{i}", "2026-01-01", value=str(i)) for i in (1, 2, 3)),
            *(
                reading("D1", None, "Temperature", value)
                for value in ("10", "10", "13")
            ),
            reading("D2", "2026-01-01", "Temperature", "21"),
        ],
    )
    assert result.count() == 14
    assert_rows_equal(
        result.where("NOT by_type AND NOT by_model").drop(
            "by_type", "by_model", "property_type", "device_model"
        ),
        [
            (True, "Leeds", 2, 1, 1.0, 11.0),
            (True, None, 1, 1, 2.0, 21.0),
            (False, None, 3, 2, 3.0, 16.0),
        ],
    )


def test_weekly_load_profile_handles_daylight_saving_time(run):
    times = ["03-29 00:59", "03-29 01:00", "04-04 23:00", "10-25 00:30", "10-25 01:30"]
    readings = [
        reading("D1", f"2026-{time}", value=str(i)) for i, time in enumerate(times)
    ]
    readings += [
        reading("D1", f"2026-{time}", "Motion_Detected", str(i))
        for i, time in enumerate(times[3:])
    ]
    assert_rows_equal(
        run(
            "weekly_load_profile",
            **ONE_HOME,
            stg_telemetry_readings=[*readings, reading("D1", None)],
        ),
        [
            ("Flat", 0, 0, 2, 1.0, None, None),
            ("Flat", 0, 1, 2, 3.5, None, 0.5),
            ("Flat", 0, 2, 1, 1.0, None, None),
        ],
    )


def test_customer_overview(run):
    tables = {name: rows * 2 for name, rows in ONE_HOME.items()}
    tables["stg_properties"] += [property_row("P2"), property_row("P2", "C2")]
    result = run(
        "customer_overview",
        **tables,
        stg_customers=[
            (customer_id, None, None, None, tier, None, "Open")
            for customer_id, tier in [("C1", None), ("C1", "Plus"), ("C2", None)]
        ],
        stg_telemetry_readings=[
            reading("D1", None),
            reading("D1", None),
            reading("D1", "2026-01-01 08:00", "Humidity"),
        ],
        stg_device_alert_logs=[
            (alert_id, "D1", None, None, None, None) for alert_id in ("A", "A", None)
        ],
        stg_invoices=[
            invoice("A", 1, 2),
            invoice("A", 1, 2, amount="9"),
            invoice("B", 3, 4, amount="x"),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("C1", "Plus", "Open", 2, 1, 2.0, hour("08:00"), 1, 2, 10.0),
            ("C2", None, "Open", 0, 0, None, None, 0, 0, None),
        ],
    )


def test_energy_cost_by_tariff(run):
    rate_changes = [
        ("ls11aa", "2", "10:30:20"),
        ("LS1 1AA", "3", "10:30:20"),
        ("LS1 1AA", "x", "11:00"),
        ("M1 1AA", "9", "09:00"),
    ]
    tariffs = [
        ("T", postcode, rate, None, f"2026-01-01 {time}")
        for postcode, rate, time in rate_changes
    ]
    readings = [
        reading("D1", time)
        for time in (
            "2025-12-31",
            "2026-01-01 10:30:19",
            "2026-01-01 10:30:20",
            "2026-01-02",
        )
    ]
    assert_rows_equal(
        run(
            "energy_cost_by_tariff",
            **ONE_HOME,
            stg_telemetry_readings=readings,
            stg_utility_tariffs=tariffs,
        ),
        [
            ("P1", date(2025, 12, 31), 1.0, 1.0, None),
            ("P1", day(1), 2.0, 1.0, 3.0),
            ("P1", day(2), 1.0, 0.0, 3.0),
        ],
    )


def test_dimensions_and_postcodes(run):
    tables = {
        "stg_properties": [
            property_row("P1"),
            property_row("P1", postcode=" ls1 1aa"),
            property_row("P2", postcode="LS11AA"),
            property_row(None, postcode=None),
        ],
        "stg_rooms": [room("R1", area="1,240"), room("R2", "p1"), room("R3", None)],
        "stg_devices": [
            ("D1", "R1", "F1", "hub", " 02:ab ", "sn1", None),
            device(None, "R1"),
            device("D3", "R3"),
        ],
        "stg_firmware_releases": [
            ("F1", "1.0", None, None, "TRUE"),
            ("F1", "1.1", None, None, "yes"),
            (None, "9", *[None] * 3),
        ],
    }
    assert_rows_equal(
        run("dim_locations", **tables),
        [("R1", "P1", "Home", "Flat", "Leeds", "LS1 1AA", "Hall", 0, None)] * 2,
    )
    assert_rows_equal(
        run("dim_devices", **tables),
        [
            ("D1", "hub", "02:AB", "SN1", "1.0", True),
            ("D1", "hub", "02:AB", "SN1", "1.1", None),
            (None, "plug", None, None, None, None),
            ("D3", "plug", None, None, None, None),
        ],
    )
    assert_rows_equal(
        run("postcode_distribution", **tables),
        [("LS1 1AA", 1, 2), ("LS11AA", 1, 0), (None, 0, 0)],
    )


def test_alert_rate_by_firmware(run):
    devices = [
        device_with_firmware("D1", "F3"),
        device_with_firmware("D1", "F4"),
        device_with_firmware("D2", "F3"),
        device_with_firmware("D3", "F3"),
        device_with_firmware("D4", None),
    ]
    alerts = [
        alert_row("A1", "10:00"),
        alert_row("A1", "never", level=" CRITICAL "),
        alert_row("A2", "10:00"),
    ]
    alerts += [
        alert_row("A1", "10:00", device_id=device_id) for device_id in ("D2", "D9")
    ] + [alert_row(None, "10:00", None, "D3")]
    tables = {
        "stg_devices": devices,
        "stg_firmware_releases": FIRMWARE_RELEASES,
        "stg_device_alert_logs": alerts,
    }
    expected = [
        ("plug", "F3", "1.2", 3, 2, 3, 1, 1.0),
        ("plug", None, None, 1, 0, 0, 0, 0.0),
    ]
    assert_rows_equal(run("alert_rate_by_firmware", **tables), expected)


def test_firmware_patch_exposure_counts_only_patches_with_later_release_dates(run):
    devices = [
        device_with_firmware("D1", "F1"),
        device_with_firmware("D2", "F3"),
        device_with_firmware("D3", "F5"),
        device_with_firmware("D4", "f1"),
        device_with_firmware(None, "F1"),
    ]
    assert_rows_equal(
        run(
            "firmware_patch_exposure",
            stg_devices=devices,
            stg_firmware_releases=FIRMWARE_RELEASES,
        ),
        [
            ("D1", "F1", day(1), 1, day(2), "exposed"),
            ("D2", "F3", day(2), 0, None, "current"),
            ("D3", "F5", None, None, None, "unknown"),
            ("D4", "f1", None, None, None, "unknown"),
        ],
    )


def test_alert_resolution_times(run):
    resolution_times = ["10:00", "10:00:30", "10:02", "10:01", None, "09:59"]
    alerts = [
        alert_row(f"A{i}", "10:00", resolved_at)
        for i, resolved_at in enumerate(resolution_times)
    ]
    alerts += [
        alert_row("A3", "10:00"),
        alert_row("A3", "10:00", "10:10"),
        alert_row("A9", "never", "10:00"),
    ]
    result = run("alert_resolution_times", stg_device_alert_logs=alerts)
    assert_rows_equal(result, [("E1", "Info", 6, 1, 1, 3.125, 0.5, 10.0)])


def test_device_fault_periods_merges_overlapping_and_adjacent_alerts(run):
    intervals = [
        ("01:00", "05:00"),
        ("02:00", "03:00"),
        ("05:00", "06:30"),
        ("06:40", "06:00"),
        ("06:30:01", None),
    ]
    alerts = [
        alert_row(f"A{i}", *interval)
        for i, interval in enumerate([*intervals, ("20:00", "21:00")])
    ] * 2
    assert_rows_equal(
        run(
            "device_fault_periods",
            stg_device_alert_logs=[*alerts, alert_row("A9", "01:00", device_id=None)],
        ),
        [
            ("D1", hour("01:00"), hour("06:30"), 3, 330.0),
            ("D1", hour("06:30:01"), None, 2, None),
        ],
    )


def test_device_coverage_marks_device_silent_after_more_than_one_day(run):
    readings = [sent("D1", time) for time in ("07:59", "07:59:30", "10:00", "never")]
    readings += [
        sent("D2", "09:59:59"),
        sent("D3", "never"),
        reading(None, "2026-01-02 10:00"),
    ]
    assert_rows_equal(
        run("device_coverage", **THREE_HOMES, stg_telemetry_readings=readings).drop(
            "hardware_status"
        ),
        [
            ("D1", hour("07:59"), hour("10:00"), 2, 0.5, "live"),
            ("D2", hour("09:59:59"), hour("09:59:59"), 1, 1.0, "silent"),
            ("D3", None, None, 0, None, "never"),
        ],
    )


def test_reading_before_alert(run):
    temperatures = [
        ("10:00:10", "9"),
        ("10:00:10", "21"),
        ("10:00:10.000001", "30"),
        ("09:00", "40"),
    ]
    readings = [sent("D1", time, " Temperature", value) for time, value in temperatures]
    readings += [
        reading("D1", "2025-06-01", value="2"),
        sent("D1", "10:00", value="x"),
        sent(None, "09:00"),
    ]
    alerts = [
        alert_row("A1", "10:00:10"),
        alert_row("A1", "11:00:10+01:00"),
        alert_row(None, "10:00", None, None),
    ]
    assert_rows_equal(
        run(
            "reading_before_alert",
            stg_telemetry_readings=readings,
            stg_device_alert_logs=alerts,
        ),
        [
            (
                "A1",
                "D1",
                hour("10:00:10"),
                hour("10:00:10"),
                21.0,
                at("2025-06-01"),
                2.0,
            ),
            (None, None, hour("10:00"), None, None, None, None),
        ],
    )


def test_reporting_gaps_are_start_inclusive_and_end_exclusive(run):
    readings = [
        sent("D1", time, None, None) for time in ("01:00", "03:00", "03:00", "05:00:36")
    ]
    alerts = [
        alert_row("A1", "03:00"),
        alert_row("A1", "04:00"),
        alert_row(None, "04:00"),
        alert_row("A2", "05:00:36"),
    ]
    result = run(
        "reporting_gaps", stg_telemetry_readings=readings, stg_device_alert_logs=alerts
    )
    assert_rows_equal(result, [("D1", hour("03:00"), hour("05:00:36"), 2.01, 1)])


def test_stuck_sensor_runs_compares_values_numerically_and_requires_ten_points(run):
    readings = hourly_readings(
        "D1", [*["20", "20.0", "2e1"] * 3, "x", None, "19", *["21"] * 9], "Temperature"
    )
    readings += [
        sent("D1", "11:00", "Temperature", "20"),
        sent("D1", "04:30", value="7"),
    ]
    result = run("stuck_sensor_runs", stg_telemetry_readings=readings * 2)
    assert_rows_equal(result, [("D1", hour("00:00"), hour("11:00"), 10, 20.0)])


def test_monthly_billing_summary(run):
    invoice_data = [
        ("2/1/2026", "10", " SETTLED"),
        ("1/31/2026", "4", "Late"),
        ("2026-01-09", "2", None),
    ]
    invoice_data += [
        ("1/2/2026", "£3", "Late"),
        ("2026-04-01", "-1", ""),
        ("31/2/2026", "50", "Late"),
    ]
    invoices = [
        (f"I{i}", "C9", start, None, *rest)
        for i, (start, *rest) in enumerate(invoice_data)
    ]
    assert_rows_equal(
        run("monthly_billing_summary", stg_invoices=invoices * 2),
        [
            (day(1), None, 3, 0, 16.0, 4.0, 4.0),
            (date(2026, 2, 1), None, 1, 1, 0.0, 0.0, 4.0),
            (date(2026, 4, 1), None, 1, 0, -1.0, -1.0, 3.0),
        ],
    )


def test_hvac_zone_temperatures_weights_rooms_equally(run):
    rooms = [room("R1"), room("R2"), room("R3", "P2")]
    devices = [
        device("D1", "R1"),
        device("D2", "R1"),
        device("D3", "R2"),
        device("D4", "R3"),
    ]
    temperatures = {"D1": [18, 18], "D2": [20, 20], "D3": [23], "D4": [30, 30]}
    readings = [
        row
        for device_id, values in temperatures.items()
        for row in hourly_readings(device_id, values, "Temperature")
    ]
    result = run(
        "hvac_zone_temperatures",
        stg_rooms=rooms,
        stg_devices=devices,
        stg_telemetry_readings=readings,
    )
    assert_rows_equal(result, [("P1", "Z1", hour("00:00"), 2, 19.0, 23.0, 21.0)])


def test_power_temperature_fit_requires_24_hours_with_both_metrics(run):
    readings = [
        row
        for device_id in ("D1", "D2", "D3")
        for row in hourly_readings(device_id, range(24), "Temperature")
    ]
    readings += (
        hourly_readings("D1", range(100, 0, -2))
        + hourly_readings("D2", [5] * 24)
        + hourly_readings("D3", range(23))
    )
    result = run(
        "power_temperature_fit", **THREE_HOMES, stg_telemetry_readings=readings
    )
    assert_rows_equal(
        result, [("P1", 24, -2.0, 100.0, -1.0), ("P2", 24, 0.0, 5.0, None)]
    )


def test_property_daily_summary_breaks_peak_ties_by_earliest_hour(run):
    tables = ONE_HOME | {
        "stg_properties": [property_row("P1")] * 2,
        "stg_devices": [device("D1", "R1"), device("D2", "R1")],
    }
    readings = hourly_readings("D1", [None, 0.3, 0.1]) + hourly_readings(
        "D2", [None, None, 0.2]
    )
    readings += hourly_readings("D2", [*[None] * 24, 20, 23], "Temperature")
    result = run("property_daily_summary", **tables, stg_telemetry_readings=readings)
    assert_rows_equal(
        result,
        [
            ("P1", day(1), 2, 0.6, None, 0.3, 1),
            ("P1", day(2), 1, None, 21.5, None, None),
        ],
    )


def test_rolling_power_anomalies_uses_time_based_window(run):
    # Twelve hourly values with a mean of 10 and a sample standard deviation of 2.
    baseline = [14, 6, 12, 8, 11, 9, 11, 9, 10, 10, 10, 10]
    readings = hourly_readings("D1", [*baseline, *[None] * 12, 3]) + hourly_readings(
        "D2", [*baseline, *[None] * 13, 3]
    )
    readings += hourly_readings("D3", [*baseline, 15.9]) + hourly_readings(
        "D4", [*[10] * 12, 99]
    )
    result = run("rolling_power_anomalies", stg_telemetry_readings=readings)
    assert_rows_equal(result, [("D1", at("2026-01-02"), 3.0, 12, 10.0, 2.0, -3.5)])


def test_smooth_device_load_applies_decay_across_gaps(run):
    assert_rows_equal(
        run(
            "smooth_device_load",
            stg_telemetry_readings=hourly_readings("D1", [10, 0, "x", 18]),
        ),
        [
            ("D1", hour("00:00"), 10.0, 10.0),
            ("D1", hour("01:00"), 0.0, 8.0),
            ("D1", hour("03:00"), 18.0, 11.6),
        ],
    )


def test_top_energy_intensity(run):
    rooms = [
        room("R1"),
        room("R2", "P2"),
        room("R3", "P3", "0"),
        room("R4", "P1", "+300"),
        room("R5", "P2", "-50"),
    ]
    readings = (
        hourly_readings("D1", [5, 3])
        + hourly_readings("D2", ["2.00000001"])
        + hourly_readings("D3", [9])
        + [sent("D2", "never")]
    )
    result = run(
        "top_energy_intensity",
        **THREE_HOMES | {"stg_rooms": rooms},
        stg_telemetry_readings=readings,
    )
    assert_rows_equal(
        result,
        [
            ("Leeds", 1, "P1", 8.0, 400, 0.02),
            ("Leeds", 2, "P2", 2.00000001, 100, 0.0200000001),
        ],
    )


def test_vacant_room_energy(run):
    tables = ONE_HOME | {"stg_devices": [device("D1", "R1"), device("D2", "R1")]}
    readings = hourly_readings("D1", [1, 2, 4, 8, *[None] * 20, 16])
    readings += hourly_readings("D1", [0, 0], "Motion_Detected") + hourly_readings(
        "D2", [1, None, "x", -1], "Motion_Detected"
    )
    result = run("vacant_room_energy", **tables, stg_telemetry_readings=readings)
    assert_rows_equal(result, [("R1", day(1), 1, 2, 1.0, 10.0, 4.0)])


def test_normalize_units(run):
    measurements = [
        ("Temperature ", "212", " FAHRENHEIT"),
        ("Power_Usage", "250", "wh"),
        ("Power_Usage", "x", "kWh"),
    ]
    measurements += [("Temperature", "20", "Wh"), ("temperature", "20", "Celsius")]
    readings = [
        reading("D1", None, metric, value, unit=unit)
        for metric, value, unit in measurements
    ]
    assert_rows_equal(
        run("normalize_units", stg_telemetry_readings=readings).drop(
            "reading_id", "device_id", "timestamp"
        ),
        [
            ("Temperature", 100.0, "Celsius", "converted"),
            ("Power_Usage", 0.25, "kWh", "converted"),
            ("Power_Usage", None, "kWh", "standard"),
            ("Temperature", None, "Celsius", "unknown"),
        ],
    )


def test_parse_postcodes(run):
    properties = [
        property_row("P1", postcode=postcode)
        for postcode in (" qv1a2bd", "m 1\u00a01ae", "LS1 1A", None)
    ]
    assert_rows_equal(
        run("parse_postcodes", stg_properties=properties).drop("property_id"),
        [
            ("QV1A2BD", True, "QV1A 2BD", "QV", "QV1A", "QV1A 2"),
            ("M 1\u00a01AE", True, "M1 1AE", "M", "M1", "M1 1"),
            ("LS1 1A", False, None, None, None, None),
            (None, False, None, None, None, None),
        ],
    )


def test_reconcile_readings(run):
    tables = {
        "stg_rooms": [room("R1"), room("R2"), room("R2"), room(None)],
        "stg_devices": [
            device("D1", "R1"),
            device("D1", "R9"),
            *[device("D2", "R2")] * 3,
            device("D3", None),
        ],
    }
    readings = [sent(device_id, "10:00") for device_id in ("D1", "D2", "D3")]
    readings += [reading("D2", "2026-01-01", reading_id=None), sent(None, "never")]
    assert_rows_equal(
        run("reconcile_readings", **tables, stg_telemetry_readings=readings),
        [
            (day(1), "loaded", 1, 1),
            (day(1), "multiplied", 2, 6),
            (day(1), "unknown_room", 1, 0),
            (None, "unknown_device", 1, 0),
        ],
    )


def test_feed_delay_profile(run):
    event_times = ["10:00:01", "10:00", "08:00", "07:59:59.5", "never"]
    payloads = [
        *(json.dumps({"timestamp": f"2026-01-01 {time}"}) for time in event_times),
        "{}",
        "[]",
        None,
    ]
    feed = [(i, hour("10:00"), payload) for i, payload in enumerate(payloads)] + [
        (9, hour("11:59"), "{")
    ]
    assert_rows_equal(
        run("feed_delay_profile", telemetry_feed=feed),
        [
            (hour("10:00"), 8, 2, 2, 1, 1, 0.0, 7200.5, 7200.5),
            (hour("11:00"), 1, 1, 0, 0, 0, None, None, None),
        ],
    )
