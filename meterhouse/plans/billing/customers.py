"""Denormalized customer overview with one row per customer."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.model.fleet import open_fleet
from meterhouse.model.readings import metric_value
from meterhouse.operators.joins import skew_join
from meterhouse.schemas import ALERTS, POWER, READINGS


def aggregate_customer_totals(
    customers: DataFrame,
    properties: DataFrame,
    device_customers: DataFrame,
    readings: DataFrame,
    alerts: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Aggregate property, device, energy, alert and invoice totals per customer.

    Customers, properties and invoices must be unique by id; `device_customers` maps devices to customers.
    Each source is aggregated to one row per customer before joining to avoid double counting.
    """
    device_totals = readings.groupBy("device_id").agg(
        F.sum(metric_value(POWER)).alias("kwh"), F.max("timestamp").alias("last")
    )
    grouped_properties = properties.groupBy("customer_id")
    grouped_devices = device_customers.join(device_totals, "device_id", "left").groupBy(
        "customer_id"
    )
    grouped_alerts = skew_join(alerts, device_customers, "device_id").groupBy(
        "customer_id"
    )
    grouped_invoices = invoices.groupBy("customer_id")
    summaries = [
        grouped_properties.agg(F.count("*").alias("property_count")),
        grouped_devices.agg(
            F.count("*").alias("device_count"),
            F.sum("kwh").alias("total_kwh"),
            F.max("last").alias("last_reading_at"),
        ),
        grouped_alerts.agg(F.count_distinct("alert_id").alias("alert_count")),
        grouped_invoices.agg(
            F.count("*").alias("invoice_count"), F.sum("amount_due").alias("total_due")
        ),
    ]
    overview = reduce(
        lambda acc, summary: acc.join(summary, "customer_id", "left"),
        summaries,
        customers,
    )
    return overview.fillna(
        0, ["property_count", "device_count", "alert_count", "invoice_count"]
    )


def customer_overview(spark: SparkSession, source: str) -> DataFrame:
    """Build one wide row per customer with property, device, energy, alert and billing totals."""
    fleet = open_fleet(spark, source)
    return aggregate_customer_totals(
        fleet.unique("customers", "billing_tier", "account_status"),
        fleet.unique("properties", "customer_id"),
        fleet.homes("customer_id"),
        fleet.core(READINGS),
        fleet.core(ALERTS, "alert_id", "device_id"),
        fleet.unique("invoices", "customer_id", "amount_due"),
    )
