"""Test physical plan properties that determine job performance on a cluster."""

import pytest
from pyspark.sql import functions as F

from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import hourly_energy
from meterhouse.operators.joins import skew_join
from meterhouse.plans.billing.tariffs import compute_daily_costs
from meterhouse.plans.energy.properties import top_energy_intensity
from meterhouse.schemas import TABLE_COLUMNS, READINGS
from tests.building import create_dataframe, get_read_and_shuffle_row_counts, settings
from tests.comparing import assert_rows_equal, at


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def fleet(spark, awkward_source):
    return open_fleet(spark, awkward_source)


@pytest.mark.parametrize("table", TABLE_COLUMNS)
def test_cleaning_uses_no_shuffle_or_python_udfs(fleet, plan_of, table):
    plan = plan_of(fleet.core(table))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_facts_scan_readings_once_with_column_pruning(fleet, plan_of):
    plan = plan_of(fleet.facts())
    assert plan.count("stg_telemetry_readings") == 1
    assert "unit_of_measure" not in plan


def test_filters_do_not_reparse_columns(fleet, plan_of):
    baseline_count = plan_of(fleet.core(READINGS, "timestamp", "metric_value")).count(
        "regexp_extract"
    )
    assert (
        plan_of(hourly_energy(fleet.core(READINGS))).count("regexp_extract")
        == baseline_count
    )


def test_top_n_per_city_applies_partial_limit_before_shuffle(
    spark, awkward_source, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        top_energy_intensity(spark, awkward_source)
    )


def test_skew_join_splits_hot_key_when_joined_with_own_aggregate(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 'hot', nullif(id, 1) || '')")
    )
    with settings(spark, skew_conf):
        joined = (
            skew_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan_of(joined)


def test_readings_are_preaggregated_before_tariff_join(spark):
    # D2 sends 99% of one hour's readings. Only D1's postal code gets a new tariff every minute.
    readings = spark.range(360_000, numPartitions=2).selectExpr(
        "if(id % 100 = 0, 'D1', 'D2') AS device_id",
        "timestamp_millis(id * 10) AS timestamp",
        "'Power_Usage' AS metric_type",
        "1d AS metric_value",
    )
    device_locations = create_dataframe(
        spark,
        "device_id string, property_id string, postal_code string",
        [("D1", "P1", "A"), ("D2", "P2", "B")],
    )
    tariff_starts = [("A", f"{minute:02d}:30") for minute in range(60)] + [
        ("B", "30:30")
    ]
    tariffs = [
        (postal_code, at(f"1970-01-01 00:{time}"), 2.0)
        for postal_code, time in tariff_starts
    ]
    tariffs = create_dataframe(
        spark,
        "postal_code string, effective_from timestamp_ntz, rate_per_kwh double",
        tariffs,
    )
    shuffle_rows_before = get_read_and_shuffle_row_counts(spark)[1]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        costs = compute_daily_costs(readings, device_locations, tariffs).select(
            "property_id", "unpriced_kwh"
        )
        assert_rows_equal(costs, [("P1", 30.0), ("P2", 1830 * 99.0)])
    readings_in_tariff_change_minutes = 3600 + 60 * 99
    assert (
        get_read_and_shuffle_row_counts(spark)[1] - shuffle_rows_before
        < 6 * readings_in_tariff_change_minutes
    )
