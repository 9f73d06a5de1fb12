"""Test sketch-based estimates against exact counts."""

from collections import Counter, defaultdict

import pytest

from meterhouse.definitions import build_definition_query
from meterhouse.plans.health import traffic
from tests.comparing import assert_results_equal, collect_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def source(request, sample_data, awkward_source):
    return str(sample_data / "sf0.01") if request.param == "sample" else awkward_source


@pytest.fixture(scope="module")
def days(source):
    """Return the cleaned readings grouped by UTC date."""
    readings_by_day = defaultdict(list)
    for row in run_sql(source, build_definition_query("clean_telemetry")).to_pylist():
        if row["timestamp"]:
            readings_by_day[row["timestamp"].date()].append(row)
    return readings_by_day


def test_distinct_counts_are_within_five_percent(spark, warehouse, source, days):
    result = traffic.approx_active_devices(spark, source, warehouse.root.path)
    rows = collect_rows(result)
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(readings)) for day, readings in days.items()
    )
    for day, _, *estimates in rows:
        week_readings = [
            row
            for other_day, readings in days.items()
            if 0 <= (day - other_day).days < 7
            for row in readings
        ]
        count_inputs = [
            (days[day], "reading_id"),
            (days[day], "device_id"),
            (week_readings, "device_id"),
        ]
        exact_counts = [
            len({row[column] for row in readings} - {None})
            for readings, column in count_inputs
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)
    assert_results_equal(
        traffic.estimate_active_devices(warehouse.read(traffic.DAILY_SKETCHES)), result
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, source, days):
    groups = defaultdict(list)
    for day, readings in days.items():
        for row in readings:
            if row["metric_value"] is not None:
                groups[day, row["metric_type"], row["unit_of_measure"]].append(
                    row["metric_value"]
                )
    rows = collect_rows(traffic.approx_metric_percentiles(spark, source))
    assert Counter(row[:6] for row in rows) == Counter(
        (*key, len(v), min(v), max(v)) for key, v in groups.items()
    )
    for row in rows:
        values, estimates = groups[row[:3]], list(row[6:])
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(
            estimates, traffic.PERCENTILES.values(), strict=True
        ):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_reports_heavy_hitters_and_excludes_low_volume_devices(spark, source, days):
    rows = collect_rows(traffic.approx_chatty_devices(spark, source))
    for day, readings in days.items():
        exact_counts = Counter(
            row["device_id"] for row in readings if row["device_id"] is not None
        )
        total, reported = exact_counts.total(), {
            row[1]: row[2:] for row in rows if row[0] == day
        }
        assert reported.keys() >= {
            device_id
            for device_id, count in exact_counts.items()
            if count >= 0.01 * total
        }
        for device_id, (estimate, reported_total) in reported.items():
            assert reported_total == total
            assert exact_counts[device_id] >= 0.005 * total
            assert abs(estimate - exact_counts[device_id]) <= 0.0025 * total
