"""Evaluate predictions on held-out data against a naive baseline."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.running import over_preceding, with_running_aggregates
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORES_TABLE = "models.scores"


def compute_roc_auc(
    df: DataFrame, label_col: str, model: str, baseline: str
) -> DataFrame:
    """Return one row with the exact ROC AUC of the `model` and `baseline` score columns.

    Ties count as half. The AUC is null unless both classes are present.
    """
    scores = df.select(
        label_col,
        F.col(model).cast("double").alias("model"),
        F.col(baseline).alias("baseline"),
    )
    label_counts = (
        scores.unpivot(label_col, ["model", "baseline"], "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
    )
    bucket = F.floor(F.asinh("score") * 10_000)
    ranked = with_running_aggregates(
        label_counts,
        ["scorer"],
        ["score"],
        bucket,
        lower=over_preceding(F.sum, F.col("misses")),
    )
    u_statistic = F.sum(
        F.col("hits") * (F.coalesce("lower", F.lit(0)) + F.col("misses") / 2)
    )
    auc_df = ranked.groupBy("scorer").agg(
        F.try_divide(F.try_divide(u_statistic, F.sum("hits")), F.sum("misses")).alias(
            "area"
        )
    )
    return auc_df.groupBy().pivot("scorer", ["model", "baseline"]).max("area")


def report_score(
    warehouse: Warehouse, model_name: str, metric: str, score_df: DataFrame
) -> None:
    """Upsert a single row of `model` and `baseline` scores into `SCORES_TABLE` and log it."""
    record_df = score_df.select(
        F.lit(model_name).alias("name"),
        F.lit(metric).alias("measure"),
        "model",
        "baseline",
    )
    stored = warehouse.table(SCORES_TABLE, key=["name"]).upsert(record_df).first()
    log.info(
        "%s: %s is %s, against %s for the baseline",
        model_name,
        metric,
        stored.model,
        stored.baseline,
    )
