"""Predict which devices are likely to raise a critical alert in the coming week."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.clock import DAY, elapsed_time, timestamp_literal
from meterhouse.learning.evaluation import compute_roc_auc, report_score
from meterhouse.learning.logistic import fit_logistic, predict_probability
from meterhouse.model.alerts import is_critical
from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import filter_timestamped_readings
from meterhouse.operators.joins import skew_join
from meterhouse.schemas import ALERTS
from meterhouse.sources.scratch import materialize, releasing_scratch
from meterhouse.sources.warehouse import Warehouse

MODEL_TABLE = "models.critical_alert_weights"
RISKS_TABLE = "models.critical_alert_risks"

FEATURES = ("log_alerts", "log_critical_share")

# Smoothing strength: at this many alerts, a device's critical rate and its device model's rate have equal weight.
_PRIOR_ALERTS = 20


class TrainingWindow(NamedTuple):
    """The number of `labelled` training weeks before the cutoff, and the feature `look_back` in weeks."""

    labelled: int = 1
    look_back: int = 4


def build_weekly_examples(
    devices: DataFrame,
    alerts: DataFrame,
    cutoff: str,
    weeks: TrainingWindow = TrainingWindow(),
) -> DataFrame:
    """Build one example per device for `week` 0, which starts at the cutoff, and for each labelled week before it.

    Features use only alerts from before the example's week, and the `had_critical` label uses only
    that week, so no post-cutoff data leaks into the rows for negative weeks.
    """
    example_weeks = range(-weeks.labelled, 1)
    observed_weeks = range(-weeks.labelled - weeks.look_back, 1)
    deduped_alerts = (
        filter_timestamped_readings(alerts)
        .withColumn(
            "week",
            F.floor(elapsed_time(timestamp_literal(cutoff), "timestamp", 7 * DAY)),
        )
        .where("week <= 0")
        .groupBy("device_id", "alert_id")
        .agg(
            F.min("week").alias("raised"),
            *(_has_critical_alert(week) for week in observed_weeks),
        )
    )
    map_args = (
        column
        for week in example_weeks
        for column in _weekly_snapshot(week, weeks.look_back)
    )
    per_device = deduped_alerts.groupBy("device_id").agg(
        F.create_map(*map_args).alias("snapshots")
    )
    snapshots = materialize(
        devices.join(per_device, "device_id", "left")
        .withColumn("week", F.explode(F.lit(list(example_weeks))))
        .withColumn("snapshot", F.col("snapshots")[F.col("week")])
        .select("device_id", "device_model", "week", "snapshot.*")
        .fillna(
            {"earlier_alerts": 0, "alerts": 0, "critical": 0, "had_critical": False}
        )
    )
    device_model_rates = snapshots.groupBy("device_model", "week").agg(
        ((F.sum("critical") + 1) / (F.sum("alerts") + 10)).alias("model_share")
    )
    smoothed_rate = (F.col("critical") + _PRIOR_ALERTS * F.col("model_share")) / (
        F.col("alerts") + _PRIOR_ALERTS
    )
    return skew_join(
        snapshots, device_model_rates, ["device_model", "week"], nulls_match=True
    ).withColumns(
        {"log_alerts": F.log1p("alerts"), "log_critical_share": F.log(smoothed_rate)}
    )


def predict_alert_risks(
    devices: DataFrame,
    alerts: DataFrame,
    warehouse: Warehouse,
    cutoff: str,
    weeks: TrainingWindow = TrainingWindow(),
) -> DataFrame:
    """Train on the labelled weeks before the cutoff, and write the model, each device's risk and the ROC AUC."""
    examples = build_weekly_examples(devices, alerts, cutoff, weeks)
    model = warehouse.table(MODEL_TABLE).replace(
        fit_logistic(examples.where("week < 0"), FEATURES, "had_critical")
    )
    risk = predict_probability(model).alias("risk")
    risks = warehouse.table(RISKS_TABLE).replace(
        examples.where("week = 0").select(
            "device_id", "earlier_alerts", risk, "had_critical"
        )
    )
    auc_df = compute_roc_auc(
        risks, "had_critical", model="risk", baseline="earlier_alerts"
    )
    report_score(warehouse, "critical_alerts", "area under the ROC curve", auc_df)
    return risks


@releasing_scratch
def predict_critical_alerts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: str = "2026-03-28",
    weeks: TrainingWindow = TrainingWindow(),
) -> DataFrame:
    """Predict each device's risk of a critical alert in the week starting at the cutoff, for maintenance planning."""
    fleet = open_fleet(spark, source, warehouse)
    alerts = fleet.core(ALERTS, "alert_id", "device_id", "timestamp", "security_level")
    return predict_alert_risks(
        fleet.unique("devices", "device_model"), alerts, fleet.warehouse, cutoff, weeks
    )


def _has_critical_alert(week: int) -> Column:
    return F.bool_or(is_critical() & (F.col("week") == week)).alias(f"critical_{-week}")


def _weekly_snapshot(week: int, look_back: int) -> tuple[Column, Column]:
    """Return a map entry from `week` to a struct of the device's prior alert counts and its label for that week."""
    is_earlier = F.col("alert_id").isNotNull() & (F.col("raised") < week)
    is_recent = is_earlier & (F.col("raised") >= week - look_back)
    was_critical = F.array_max(
        F.array(*(f"critical_{lag - week}" for lag in range(1, look_back + 1)))
    )
    return F.lit(week), F.struct(
        F.count_if(is_earlier).alias("earlier_alerts"),
        F.count_if(is_recent).alias("alerts"),
        F.count_if(is_recent & was_critical).alias("critical"),
        F.bool_or(f"critical_{-week}").alias("had_critical"),
    )
