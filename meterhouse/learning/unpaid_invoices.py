"""Predict which recent invoices are likely to go unpaid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.learning.evaluation import report_score
from meterhouse.learning.logistic import fit_logistic, predict_probability
from meterhouse.model.fleet import open_fleet
from meterhouse.model.invoices import is_unpaid
from meterhouse.operators.joins import skew_join
from meterhouse.operators.reshape import filter_not_null
from meterhouse.sources.scratch import materialize, releasing_scratch
from meterhouse.sources.warehouse import Warehouse

MODEL_TABLE = "models.unpaid_invoice_weights"
RISKS_TABLE = "models.unpaid_invoice_risks"

FEATURES = ("history_log_odds", "log_amount")

# Smoothing strength: at this many invoices, a customer's unpaid rate and their tier's rate have equal weight.
_PRIOR_INVOICES = 2


def build_invoice_examples(
    invoices: DataFrame, customers: DataFrame, cutoff: str
) -> DataFrame:
    """Build one example per dated invoice, with its `unpaid` label, `is_recent` flag and features.

    To avoid target leakage, features use only the labels of invoices before the cutoff, and a customer's
    history excludes the invoice itself. Pre-cutoff labels are also returned in `known` as 1 or 0.
    """
    dated_invoices = filter_not_null(
        invoices, "billing_period_start"
    ).withColumnRenamed("billing_period_start", "period_start")
    labelled = materialize(
        skew_join(dated_invoices, customers, "customer_id", "left")
        .withColumns(
            {
                "unpaid": is_unpaid(),
                "is_recent": F.col("period_start") >= F.lit(cutoff).cast("date"),
            }
        )
        .withColumn("known", F.when(~F.col("is_recent"), F.col("unpaid").cast("int")))
    )
    history = labelled.groupBy("customer_id").agg(
        F.sum("known").alias("missed"), F.count("known").alias("billed")
    )
    tier_rate = (F.count_if(F.col("known") == 1) + 1) / (F.count("known") + 2)
    tier_rates = labelled.groupBy("billing_tier").agg(tier_rate.alias("tier_share"))
    joined = skew_join(
        skew_join(labelled, history, "customer_id", "left"),
        tier_rates,
        "billing_tier",
        nulls_match=True,
    )

    num_unpaid = F.coalesce(F.col("missed") - F.coalesce("known", F.lit(0)), F.lit(0))
    num_billed = F.coalesce(
        F.col("billed") - F.col("known").isNotNull().cast("int"), F.lit(0)
    )
    unpaid_rate = (num_unpaid + _PRIOR_INVOICES * F.col("tier_share")) / (
        num_billed + _PRIOR_INVOICES
    )
    return joined.withColumns(
        {
            "history_log_odds": F.log(unpaid_rate / (1 - unpaid_rate)),
            "log_amount": F.log1p(F.greatest("amount_due", F.lit(0.0))),
        }
    )


def predict_invoice_risks(
    invoices: DataFrame, customers: DataFrame, warehouse: Warehouse, cutoff: str
) -> DataFrame:
    """Train on invoices before the cutoff, and write the model, each later invoice's risk and the mean squared error."""
    examples = build_invoice_examples(invoices, customers, cutoff)
    train_df = examples.dropna(subset="known")
    model = warehouse.table(MODEL_TABLE).replace(
        fit_logistic(train_df, FEATURES, "known")
    )
    risk = predict_probability(model).alias("risk")
    risks = warehouse.table(RISKS_TABLE).replace(
        examples.where("is_recent").select(
            "invoice_id", "customer_id", "period_start", risk, "unpaid"
        )
    )
    predictions = risks.withColumns(
        {"model": F.col("risk"), "baseline": train_df.agg(F.avg("known")).scalar()}
    )
    label = F.col("unpaid").cast("int")
    mse_df = predictions.agg(
        *(
            F.avg((F.col(name) - label) ** 2).alias(name)
            for name in ("model", "baseline")
        )
    )
    report_score(warehouse, "unpaid_invoices", "mean squared error", mse_df)
    return risks


@releasing_scratch
def predict_unpaid_invoices(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: str = "2026-02-01"
) -> DataFrame:
    """Predict the non-payment risk of each invoice on or after the cutoff date from earlier payment history."""
    fleet = open_fleet(spark, source, warehouse)
    invoices = fleet.unique(
        "invoices",
        "customer_id",
        "billing_period_start",
        "amount_due",
        "payment_status",
    )
    return predict_invoice_risks(
        invoices, fleet.unique("customers", "billing_tier"), fleet.warehouse, cutoff
    )
