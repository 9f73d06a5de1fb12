"""Test model accuracy on held-out data and check for data leakage past the cutoff."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterhouse.definitions import build_definition_query
from meterhouse.functions.clock import timestamp_literal
from meterhouse.learning import (
    abnormal_days,
    critical_alerts,
    load_forecast,
    load_shapes,
    unpaid_invoices,
)
from meterhouse.learning.evaluation import SCORES_TABLE
from meterhouse.model.fleet import open_fleet
from meterhouse.schemas import ALERTS, TABLE_COLUMNS, READINGS
from tests.building import device, create_dataframe, reading, write_source
from tests.comparing import (
    assert_rows_equal,
    assert_results_equal,
    collect_rows,
    run_sql,
)


@pytest.fixture
def source(sample_data):
    return str(sample_data / "sf0.01")


def area_under_roc(scores, labels):
    positives = scores[labels].to_numpy()
    negatives = scores[~labels].to_numpy()
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def test_forecast_beats_device_mean_baseline(spark, warehouse, source):
    result = load_forecast.forecast_device_load(spark, source, warehouse.root.path)
    expected = run_sql(
        source,
        f"""WITH energy AS ({build_definition_query("hourly_energy")})
        SELECT device_id, event_hour, hour_kwh AS actual_kwh, mean_kwh
        FROM (
            SELECT device_id, avg(hour_kwh) AS mean_kwh, DATE '2026-04-03' + to_hours(unnest(range(24))) AS event_hour
            FROM energy WHERE energy.event_hour < '2026-04-03' GROUP BY device_id HAVING count(*) >= 72
        ) LEFT JOIN energy USING (device_id, event_hour)""",
    )
    assert_results_equal(
        result.drop("predicted_kwh"), expected.drop_columns("mean_kwh")
    )

    result_pdf = result.toArrow().to_pandas()
    expected_pdf = expected.to_pandas()
    model_mae = (result_pdf.predicted_kwh - result_pdf.actual_kwh).abs().mean()
    baseline_mae = (expected_pdf.mean_kwh - expected_pdf.actual_kwh).abs().mean()
    assert (result_pdf.predicted_kwh >= 0).all()
    assert model_mae <= 0.6 * baseline_mae
    assert_rows_equal(
        warehouse.read(SCORES_TABLE).select("model", "baseline"),
        [(model_mae, baseline_mae)],
    )


def test_forecast_ignores_readings_after_cutoff(spark, warehouse, source):
    readings = open_fleet(spark, source).core(READINGS)
    cutoff = "2026-04-01"
    forecasts = [
        load_forecast.backtest_forecast(df, warehouse, cutoff).drop("actual_kwh")
        for df in (
            readings,
            readings.where(F.col("timestamp") < timestamp_literal(cutoff)),
        )
    ]
    assert_results_equal(*forecasts)


def build_alert_outcomes_sql(cutoff):
    return f"""SELECT device_id, count(DISTINCT alert_id) FILTER ("timestamp" < '{cutoff}') AS earlier_alerts,
        count(*) FILTER (
            lower(trim(security_level)) = 'critical' AND "timestamp"::DATE - DATE '{cutoff}' BETWEEN 0 AND 6
        ) > 0 AS had_critical
    FROM stg_devices LEFT JOIN ({build_definition_query("clean_alerts")}) USING (device_id)
    WHERE device_id IS NOT NULL GROUP BY ALL"""


def test_alert_risk_auc_matches_or_beats_alert_count_baseline(
    spark, warehouse, sample_data
):
    source = str(sample_data / "sf0.1")
    result = critical_alerts.predict_critical_alerts(spark, source, warehouse.root.path)
    assert_results_equal(
        result.drop("risk"), run_sql(source, build_alert_outcomes_sql("2026-03-28"))
    )

    result_pdf = result.toArrow().to_pandas()
    model_auc, baseline_auc = (
        area_under_roc(scores, result_pdf.had_critical)
        for scores in (result_pdf.risk, result_pdf.earlier_alerts)
    )
    assert model_auc >= baseline_auc
    assert result_pdf.risk.mean() == pytest.approx(
        result_pdf.had_critical.mean(), abs=0.05
    )
    assert_rows_equal(
        warehouse.read(SCORES_TABLE).select("model", "baseline"),
        [(model_auc, baseline_auc)],
    )


def test_alert_risks_ignore_alerts_after_cutoff(spark, warehouse, awkward_source):
    fleet = open_fleet(spark, awkward_source)
    cutoff = "2026-03-30"
    devices = fleet.unique("devices", "device_model")
    alerts = fleet.core(ALERTS)
    full_result, truncated_result = (
        critical_alerts.predict_alert_risks(devices, df, warehouse, cutoff)
        for df in (alerts, alerts.where(F.col("timestamp") < timestamp_literal(cutoff)))
    )
    assert_results_equal(
        full_result.drop("risk"),
        run_sql(awkward_source, build_alert_outcomes_sql(cutoff)),
    )
    assert_results_equal(
        full_result.drop("had_critical"), truncated_result.drop("had_critical")
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_rows(full_result.select("risk")))


def test_invoice_risks_beat_unpaid_rate_baseline(spark, warehouse, source):
    result = unpaid_invoices.predict_unpaid_invoices(spark, source, warehouse.root.path)
    invoices_sql = f"""SELECT invoice_id, customer_id, billing_period_start AS period_start,
        lower(trim(payment_status)) <> 'settled' AS unpaid FROM ({build_definition_query("typed_invoices")}) WHERE is_least"""
    assert_results_equal(
        result.drop("risk"),
        run_sql(source, f"{invoices_sql} AND period_start >= '2026-02-01'"),
    )

    unpaid_rate = (
        run_sql(source, f"{invoices_sql} AND period_start < '2026-02-01'")
        .to_pandas()
        .unpaid.astype(float)
        .mean()
    )
    result_pdf = result.toArrow().to_pandas()
    model_brier, baseline_brier = (
        ((prob - result_pdf.unpaid.astype(float)) ** 2).mean()
        for prob in (result_pdf.risk, unpaid_rate)
    )
    assert model_brier <= 0.8 * baseline_brier
    assert_rows_equal(
        warehouse.read(SCORES_TABLE).select("model", "baseline"),
        [(model_brier, baseline_brier)],
    )


def test_invoice_risks_have_no_label_leakage(spark, warehouse, awkward_source):
    fleet = open_fleet(spark, awkward_source)
    cutoff = "2026-03-01"
    invoices = fleet.unique("invoices", *TABLE_COLUMNS["invoices"][1:])
    customers = fleet.unique("customers", "billing_tier")
    masked_status = F.when(
        F.col("billing_period_start") < cutoff, F.col("payment_status")
    )
    full_result, masked_result = (
        unpaid_invoices.predict_invoice_risks(df, customers, warehouse, cutoff).drop(
            "unpaid"
        )
        for df in (invoices, invoices.withColumn("payment_status", masked_status))
    )
    assert_results_equal(full_result, masked_result)
    assert all(0 <= risk <= 1 for (risk,) in collect_rows(full_result.select("risk")))


def squared_centroid_distances(profiles, cluster_ids):
    """Return each profile's squared distances to its assigned centroid and to the nearest centroid."""
    assigned_distances = (
        (profiles - profiles.groupby(cluster_ids).transform("mean")) ** 2
    ).sum(axis=1)
    all_distances = [
        ((profiles - centroid) ** 2).sum(axis=1)
        for _, centroid in profiles.groupby(cluster_ids).mean().iterrows()
    ]
    return assigned_distances, pd.concat(all_distances, axis=1).min(axis=1)


def test_load_clustering_converges_and_beats_peak_hour_baseline(
    spark, warehouse, source
):
    result = load_shapes.cluster_load_profiles(spark, source, warehouse.root.path)
    energy = run_sql(source, build_definition_query("hourly_energy")).to_pandas()
    hourly_means = energy.pivot_table(
        "hour_kwh", "device_id", energy.event_hour.dt.hour
    ).dropna()
    profiles = hourly_means.div(hourly_means.sum(axis=1), axis=0)[
        hourly_means.sum(axis=1) > 0
    ]
    result_pdf = result.toArrow().to_pandas().set_index("device_id").sort_index()
    assert list(result_pdf.index) == list(profiles.index)
    assert set(result_pdf.cluster_id) == {0, 1, 2, 3}

    assigned_distances, nearest_distances = squared_centroid_distances(
        profiles, result_pdf.cluster_id
    )
    assert list(result_pdf.squared_distance) == pytest.approx(list(assigned_distances))
    assert np.isclose(assigned_distances, nearest_distances).mean() >= 0.99
    assert (
        assigned_distances.sum()
        <= squared_centroid_distances(profiles, profiles.idxmax(axis=1) // 6)[0].sum()
    )

    centroids = warehouse.read(load_shapes.CENTROIDS_TABLE)
    new_profiles = centroids.toDF("device_id", "profile")
    assert_rows_equal(
        load_shapes.assign_clusters(new_profiles, centroids),
        [(i, 0.0, i) for i in range(4)],
    )


@pytest.mark.parametrize("different", [1, 3, 4, 6])
def test_all_clusters_are_used_when_devices_share_peak_hour(spark, different):
    rows = [(f"D{i}", [0.9, 0.01 * (i % different), *[0.0] * 22]) for i in range(13)]
    assignments, _ = load_shapes.cluster_profiles(
        create_dataframe(spark, "device_id string, profile array<double>", rows)
    )
    assert assignments.select("cluster_id").distinct().count() == min(different, 4)


def test_detects_injected_faults_as_abnormal_days(spark, tmp_path):
    rng = random.Random(1)

    def make_daily_readings(device_id, day, temperature=None, count=24):
        values = [temperature or rng.gauss(20, 1) for _ in range(count)]
        return [
            reading(
                device_id, f"2026-01-0{day}", "Temperature", str(value), unit="Celsius"
            )
            for value in values
        ]

    normal_readings = [
        row
        for i in range(10)
        for day in range(1, 8)
        for row in make_daily_readings(f"D{i}", day)
    ]
    faulty_readings = make_daily_readings(
        "D1", 8, temperature=20.5
    ) + make_daily_readings("D2", 8, count=900)
    source = write_source(
        tmp_path,
        stg_devices=[
            *(device(f"D{i}", "R1", "thermostat") for i in range(10)),
            device("H", "R1", "hub"),
        ],
        stg_telemetry_readings=normal_readings
        + faulty_readings
        + make_daily_readings("H", 1, count=900),
        stg_device_alert_logs=[
            (f"A{i}", "D3", "2026-01-02", "E", "Info", None) for i in range(40)
        ],
    )
    result = abnormal_days.detect_abnormal_device_days(spark, source)
    assert_rows_equal(
        result.select("rank", "device_id", "event_day", "sign"),
        [
            (1, "D1", date(2026, 1, 8), "log_temperature_range"),
            (2, "D2", date(2026, 1, 8), "log_readings"),
            (3, "D3", date(2026, 1, 2), "log_alerts"),
        ],
    )


def test_detects_alerts_without_readings_and_extreme_range_in_sparse_readings(
    spark, tmp_path
):
    device_days = [
        (f"D{i}", f"2026-01-0{day}") for i in range(5) for day in range(1, 4)
    ]
    readings = [
        reading(*key, "Temperature", value, unit="Celsius")
        for key in device_days
        for value in ("19", "20", "21")
    ]
    readings += [
        reading("wild", "2026-01-02", "Temperature", value, unit="Celsius")
        for value in ("-20", "20", "60")
    ]
    alerts = [
        (f"A{i}", "silent", day, "E", "Critical", None)
        for i in range(50)
        for day in ("2026-01-02", "2025-12-01")
    ]
    devices = [
        device(device_id, "R1")
        for device_id in ["wild", "silent", *(f"D{i}" for i in range(5))]
    ]
    source = write_source(
        tmp_path,
        stg_devices=devices,
        stg_telemetry_readings=readings,
        stg_device_alert_logs=alerts,
    )
    assert_rows_equal(
        abnormal_days.detect_abnormal_device_days(spark, source).select(
            "rank", "device_id", "event_day", "sign"
        ),
        [
            (1, "wild", date(2026, 1, 2), "log_temperature_range"),
            (2, "silent", date(2026, 1, 2), "log_critical_alerts"),
        ],
    )
