"""Forecast each device's hourly energy use for the next day from its daily seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import (
    HOUR,
    hour_of_day,
    hour_start,
    timestamp_literal,
    add_seconds,
)
from meterhouse.learning.evaluation import report_score
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import hourly_energy
from meterhouse.schemas import READINGS
from meterhouse.sources.scratch import materialize, releasing_scratch
from meterhouse.sources.warehouse import Warehouse

MODEL_TABLE = "models.daily_rhythms"
FORECASTS_TABLE = "models.load_forecasts"

MIN_HISTORY_HOURS = 72


def fit_daily_seasonality(
    history: DataFrame, min_hours: int = MIN_HISTORY_HOURS
) -> DataFrame:
    """Compute each device's `mean_kwh` and a `usual_kwh` map keyed by hour of day from `hourly_energy` output.

    Given enough days, each hour uses a trimmed mean that drops its highest and lowest values, so a
    single spike or a partial hour caused by an outage doesn't distort the forecast.
    """
    num_days, total = F.count("*"), F.sum("hour_kwh")
    trimmed_mean = F.try_divide(
        total - F.max("hour_kwh") - F.min("hour_kwh"), num_days - 2
    )
    by_hour = history.groupBy("device_id", hour_of_day("event_hour").alias("hour")).agg(
        num_days.alias("days"),
        total.alias("total"),
        F.when(num_days >= 4, trimmed_mean).otherwise(total / num_days).alias("usual"),
    )
    seasonality = by_hour.groupBy("device_id").agg(
        F.sum("days").alias("history_hours"),
        (F.sum("total") / F.sum("days")).alias("mean_kwh"),
        F.map_from_entries(F.collect_list(F.struct("hour", "usual"))).alias(
            "usual_kwh"
        ),
    )
    return seasonality.where(F.col("history_hours") >= min_hours)


def forecast_day(seasonality: DataFrame, start: Column) -> DataFrame:
    """Return `predicted_kwh` per device for each of the 24 hours from `start`, using `fit_daily_seasonality` output."""
    steps = seasonality.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(23))))
    hours = steps.withColumn("event_hour", add_seconds(start, F.col("step") * HOUR))
    expected_kwh = F.coalesce(F.col("usual_kwh")[hour_of_day("event_hour")], "mean_kwh")
    return hours.select(
        "device_id",
        "event_hour",
        F.greatest(expected_kwh, F.lit(0.0)).alias("predicted_kwh"),
    )


def backtest_forecast(
    readings: DataFrame, warehouse: Warehouse, cutoff: str
) -> DataFrame:
    """Train on the hours before the cutoff, and write the model, the next day's forecast and its mean absolute error."""
    start = hour_start(timestamp_literal(cutoff))
    energy = materialize(hourly_energy(readings))
    seasonality = warehouse.table(MODEL_TABLE).replace(
        fit_daily_seasonality(energy.where(F.col("event_hour") < start))
    )
    actuals = energy.where(F.col("event_hour") >= start).withColumnRenamed(
        "hour_kwh", "actual_kwh"
    )
    forecasts = warehouse.table(FORECASTS_TABLE).replace(
        forecast_day(seasonality, start).join(
            actuals, ["device_id", "event_hour"], "left"
        )
    )
    mae_df = forecasts.join(seasonality, "device_id").agg(
        F.avg(F.abs(F.col("actual_kwh") - F.col("predicted_kwh"))).alias("model"),
        F.avg(F.abs(F.col("actual_kwh") - F.col("mean_kwh"))).alias("baseline"),
    )
    report_score(warehouse, "load_forecast", "mean absolute error", mae_df)
    return forecasts


@releasing_scratch
def forecast_device_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: str = "2026-04-03"
) -> DataFrame:
    """Forecast each device's hourly energy use for the day starting at the cutoff, alongside its actual use."""
    fleet = open_fleet(spark, source, warehouse)
    return backtest_forecast(fleet.core(READINGS), fleet.warehouse, cutoff)
