"""Billing period audits, metered usage reconciliation and payment summaries.

The transformations expect typed invoices with one row per `invoice_id`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import utc_day
from meterhouse.model.fleet import open_fleet
from meterhouse.model.invoices import PAID_STATUS, is_unpaid
from meterhouse.model.readings import filter_metric_readings
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import filter_not_null
from meterhouse.operators.running import over_preceding, with_running_aggregates
from meterhouse.schemas import POWER, READINGS
from meterhouse.sources.scratch import materialize

_PERIOD_COLUMN_ALIASES = {
    "billing_period_start": "period_start",
    "billing_period_end": "period_end",
}
_PERIOD_KEY = ("customer_id", "period_start", "period_end")


def find_billing_period_issues(invoices: DataFrame) -> DataFrame:
    """Find invoices whose period is `reversed`, or has a `gap` or `overlap` with the customer's earlier periods.

    Only each customer's distinct periods are sorted, and their count is bounded by the date range.
    """
    start = F.col("period_start")
    end = F.col("period_end")
    max_prior_end = F.col("reach")
    invoice_periods = (
        invoices.withColumnsRenamed(_PERIOD_COLUMN_ALIASES)
        .select("invoice_id", *_PERIOD_KEY)
        .dropna(subset="customer_id")
    )
    invoice_periods = materialize(
        filter_not_null(invoice_periods, "period_start", "period_end")
    )
    periods = (
        invoice_periods.where(start <= end)
        .groupBy(*_PERIOD_KEY)
        .agg(F.min("invoice_id").alias("first_id"))
    )
    periods = with_running_aggregates(
        periods,
        ["customer_id"],
        ["period_start", "period_end"],
        None,
        earlier=over_preceding(F.max, end),
    )

    # When invoices share a period, all but the first are treated as overlapping that period.
    duplicate_end = F.when(F.col("invoice_id") != F.col("first_id"), end)
    with_prior_end = skew_join(
        invoice_periods, periods, _PERIOD_KEY, "left"
    ).withColumn("reach", F.greatest("earlier", duplicate_end))
    issue_type = (
        F.when(end < start, "reversed")
        .when(start <= max_prior_end, "overlap")
        .otherwise("gap")
    )
    day_count = (
        F.when(end < start, F.datediff(start, end))
        .when(
            start <= max_prior_end, F.datediff(F.least(end, max_prior_end), start) + 1
        )
        .otherwise(F.datediff(start, max_prior_end) - 1)
    )
    issues = with_prior_end.select(
        "invoice_id",
        *_PERIOD_KEY,
        issue_type.alias("problem"),
        day_count.cast("long").alias("day_count")
    )
    return issues.where("day_count > 0")


def with_metered_usage(
    invoices: DataFrame, readings: DataFrame, device_customers: DataFrame
) -> DataFrame:
    """Add the customer's metered day count and energy usage for each invoice's billing period.

    `device_customers` maps devices to customers. Energy is pre-aggregated per customer and day, and
    each distinct period is joined only to the days in the months that it overlaps.
    """
    invoice_periods = materialize(
        invoices.withColumnsRenamed(_PERIOD_COLUMN_ALIASES).select(
            "invoice_id", *_PERIOD_KEY, "amount_due"
        )
    )
    daily_usage = materialize(
        filter_metric_readings(readings, POWER)
        .groupBy("device_id", utc_day("timestamp").alias("day"))
        .agg(F.sum("metric_value").alias("kwh"))
        .join(device_customers, "device_id")
        .groupBy("customer_id", "day")
        .agg(F.sum("kwh").alias("kwh"))
    )
    date_ranges = daily_usage.groupBy("customer_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    start = F.greatest("period_start", "first_day")
    end = F.least("period_end", "last_day")
    months = F.sequence(
        F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")
    )
    periods = skew_join(
        invoice_periods.select(*_PERIOD_KEY).dropna().distinct(),
        date_ranges,
        "customer_id",
    ).where(start <= end)
    period_usage = (
        periods.withColumn("month", F.explode(months))
        .join(
            daily_usage.withColumn("month", F.trunc("day", "month")),
            ["customer_id", "month"],
        )
        .where(F.col("day").between(F.col("period_start"), F.col("period_end")))
        .groupBy(*_PERIOD_KEY)
        .agg(F.count("*").alias("metered_days"), F.sum("kwh").alias("metered_kwh"))
    )
    return skew_join(invoice_periods, period_usage, _PERIOD_KEY, "left").fillna(
        {"metered_days": 0}
    )


def aggregate_monthly_billing(
    invoices: DataFrame, customers: DataFrame, paid_status: str = PAID_STATUS
) -> DataFrame:
    """Aggregate billed and unpaid amounts by month and billing tier, with a running unpaid total per tier."""
    amount = F.col("amount_due")
    running_window = (
        Window.partitionBy("billing_tier")
        .orderBy("billing_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        skew_join(
            filter_not_null(invoices, "billing_period_start"),
            customers,
            "customer_id",
            "left",
        )
        .groupBy(
            F.trunc("billing_period_start", "month").alias("billing_month"),
            "billing_tier",
        )
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if(amount.isNull()).alias("unpriced_count"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_due"),
            F.coalesce(F.sum(F.when(is_unpaid(paid_status), amount)), F.lit(0.0)).alias(
                "unpaid_due"
            ),
        )
        .withColumn("running_unpaid", F.sum("unpaid_due").over(running_window))
    )


def audit_invoice_periods(spark: SparkSession, source: str) -> DataFrame:
    """Report overlaps, gaps and reversed billing periods in each customer's invoices."""
    return find_billing_period_issues(
        open_fleet(spark, source).unique(
            "invoices", "customer_id", *_PERIOD_COLUMN_ALIASES
        )
    )


def invoice_metered_usage(spark: SparkSession, source: str) -> DataFrame:
    """Report each invoice with the energy metered at the customer's properties during its billing period."""
    fleet = open_fleet(spark, source)
    invoices = fleet.unique(
        "invoices", "customer_id", *_PERIOD_COLUMN_ALIASES, "amount_due"
    )
    return with_metered_usage(
        invoices, fleet.core(READINGS), fleet.homes("customer_id")
    )


def monthly_billing_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report billed and unpaid amounts by month and billing tier, with the running unpaid total."""
    fleet = open_fleet(spark, source)
    invoices = fleet.unique(
        "invoices",
        "customer_id",
        "billing_period_start",
        "amount_due",
        "payment_status",
    )
    return aggregate_monthly_billing(
        invoices, fleet.unique("customers", "billing_tier")
    )
