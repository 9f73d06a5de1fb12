"""Quality rules with thresholds calibrated to bound the false rejection rate.

Each rule has a fixed grid of thresholds from lenient to strict, and a *level* selects one threshold per
rule. The grids are independent of the labels, so all labelled documents serve as a holdout set. Within
a stratum, levels are tested from lenient to strict with an exact binomial test until one fails.
Fixed-sequence testing needs no multiple-testing correction, and a Bonferroni correction covers the strata.
This is "Learn then Test" (Angelopoulos et al., 2021). The most accurate certified level is used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import GOLDEN_RATIO_64, Ragged, TextBuffer, ngrams
from meterhouse.llm.documents import wrap_in_struct, doc_id, sanitize_text
from meterhouse.llm.steps import checkpoint
from meterhouse.llm.tasks import Columns, map_partitions, make_text_udf
from meterhouse.operators.joins import skew_join

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)
# The characters that count as symbols.
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5


class QualityRule(NamedTuple):
    """Rejects a document whose `measure / unit` ratio is past a threshold, in the direction of `lenient`."""

    name: str
    measure: str
    unit: str
    lenient: float
    strict: float

    def level(self, n_levels: int) -> Column:
        """Return the lowest level (1-based) at which the rule rejects the document, or null if it never does."""
        normalised = (F.try_divide(self.measure, self.unit) - self.lenient) / (
            self.strict - self.lenient
        )
        return F.when(
            normalised < 1,
            F.greatest(F.floor(normalised * (n_levels - 1)) + 2, F.lit(1)).cast("int"),
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=0.5, strict=0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    QualityRule("long_words", "word_chars", "n_words", lenient=30, strict=10),
    QualityRule("short_words", "word_chars", "n_words", lenient=1.5, strict=3),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.25),
    QualityRule("digits", "n_digits", "word_chars", lenient=0.9, strict=0.35),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings. With probability `confidence`, every stratum's false rejection rate is at most `risk`.

    The guarantee covers documents that pass the base check: at least `min_words` words, with at most
    `max_repeat_percent` percent of them in repeated 5-grams. It assumes that the labelled documents
    are a random sample. Strata are the values of the `stratum` column, including null. Strata with
    too few good labels for any guarantee are pooled, and the guarantee applies to the pool as a whole.
    """

    risk: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: tuple[QualityRule, ...] = RULES
    levels: int = 16
    min_words: int = 10
    max_repeat_percent: int = 20

    def __post_init__(self):
        if not (
            0 < self.risk < 1
            and 0 < self.confidence < 1
            and self.levels > 1
            and self.rules
        ):
            raise ValueError(
                "risk and confidence lie between 0 and 1, and there are rules with two levels or more"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return each document's `doc_id`, `METRICS`, `base_failed`, `kept` and the names of its `failed_rules`.

    `labels` has `doc_id` and `quality`, which is 1 for good documents. Labels with a null value or id are
    ignored, and an id with several labels is good if any of them is 1. A null or empty text has no words
    and fails the base check. If no level can be certified, only the base check applies.
    """
    metrics = checkpoint(_with_metrics(docs, config).drop("row"))
    evaluated = _apply_rules(metrics, _calibrate(metrics, labels, config), config)
    return evaluated.select(
        "doc_id", *METRICS[:5], "base_failed", "kept", *METRICS[5:], "failed_rules"
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`. The input is read twice to avoid shuffling the texts."""
    evaluated = _apply_rules(
        _with_metrics(docs, config),
        calibrate_quality_levels(docs, labels, config),
        config,
    )
    return evaluated.where("kept").select("row.*")


def calibrate_quality_levels(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the selected `level` (0 if none) for each `stratum` and for the `pooled` strata.

    Each row also has `n_good` (documents labelled good), `n_rejected` (false rejections) and the test's `p_value`.
    """
    return _calibrate(_with_metrics(docs, config), labels, config)


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial probability P(X <= `successes`)."""
    counts = np.arange(1, successes + 1)
    log_ratios = np.log((trials - counts + 1) / counts) + math.log(
        probability / (1 - probability)
    )
    log_pmf = trials * math.log1p(-probability) + np.append(0, np.cumsum(log_ratios))
    return min(math.exp(np.logaddexp.reduce(log_pmf)), 1.0)


def choose_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, alpha: float
) -> int:
    """Return the certified level with the fewest errors, given document counts by first rejecting level.

    Index 0 counts documents that no level rejects. Ties go to the middle level, which has the largest margin.
    """
    false_pos = np.cumsum(good_counts) - good_counts[0]
    true_pos = np.cumsum(bad_counts) - bad_counts[0]
    max_level = 0
    while (
        max_level + 1 < len(good_counts)
        and binomial_cdf(false_pos[max_level + 1], good_counts.sum(), risk) <= alpha
    ):
        max_level += 1
    net_gains = (true_pos - false_pos)[: max_level + 1]
    best_levels = np.flatnonzero(net_gains == net_gains.max())
    return int(best_levels[len(best_levels) // 2])


def _compute_metrics(texts: pa.Array) -> Columns:
    text = TextBuffer(texts)
    in_word = ~text.spaces()
    words = text.runs(in_word)
    doc_bytes = Ragged(text.data, text.bounds)

    ngram_hashes, is_complete = ngrams(words, _REPEAT_WORDS)
    ngram_hashes = (ngram_hashes + words.owners.view(np.uint64) * GOLDEN_RATIO_64)[
        is_complete
    ]
    ordered = np.sort(ngram_hashes)
    repeat_starts = np.flatnonzero(is_complete)[
        np.isin(ngram_hashes, ordered[1:][ordered[1:] == ordered[:-1]])
    ]
    in_repeat = np.zeros(len(words.values), bool)
    in_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WORDS)] = True

    line_bytes = Ragged(
        text.data, np.append(0, np.flatnonzero(text.data == ord("\n")) + 1)
    )
    is_non_blank = np.logical_or.reduceat(in_word, line_bytes.bounds[:-1])
    starts = line_bytes.bounds[:-1][is_non_blank]
    lines = Ragged(
        text.hashes(starts, line_bytes.lengths[is_non_blank]),
        np.searchsorted(starts, text.bounds),
    )
    return {
        "n_words": words.lengths,
        "word_chars": doc_bytes.lengths
        - text.count(~in_word | (text.data & 0xC0 == 0x80)),
        "n_symbols": text.count(
            np.logical_or.reduce([text.data == symbol for symbol in _SYMBOLS])
        ),
        "n_dup_lines": lines.lengths - lines.distinct().lengths,
        "n_repeat_words": words.totals(in_repeat),
        "n_lines": lines.lengths,
        "n_capitals": text.count(text.between("A", "Z")),
        "n_digits": text.count(text.between("0", "9")),
    }


def _with_metrics(docs: DataFrame, config: RiskControl) -> DataFrame:
    metrics_udf = make_text_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    stratum = F.col(config.stratum).cast("string").alias("stratum")
    df = wrap_in_struct(
        docs, doc_id(), stratum, metrics_udf(sanitize_text()).alias("measures")
    ).select("*", "measures.*")
    is_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_percent * F.col(
        "n_words"
    )
    return df.drop("measures").withColumn(
        "base_failed", (F.col("n_words") < config.min_words) | is_repetitive
    )


def _calibrate(metrics: DataFrame, labels: DataFrame, config: RiskControl) -> DataFrame:
    doc_labels = (
        labels.dropna(subset="quality")
        .groupBy(doc_id())
        .agg(F.max(F.col("quality") == 1).alias("good"))
    )
    first_level = F.coalesce(
        F.array_min(F.array(*(rule.level(config.levels) for rule in config.rules))),
        F.lit(0),
    )
    examples = (
        metrics.where("NOT base_failed")
        .select("doc_id", "stratum", first_level.alias("level"))
        .distinct()
    )
    counts = skew_join(examples, doc_labels, "doc_id").groupBy("stratum", "level")
    counts = checkpoint(
        counts.agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
        )
    )

    # Bonferroni correction. Pooling only reduces the number of tests, so the stratum count is an upper bound.
    stratum_sizes = counts.groupBy("stratum").agg(F.sum("good").alias("size"))
    alpha = (1 - config.confidence) / max(stratum_sizes.count(), 1)
    is_pooled = F.col("size") < math.log(alpha) / math.log1p(-config.risk)
    group_keys = [
        F.when(~is_pooled, F.col("stratum")).alias("stratum"),
        is_pooled.alias("pooled"),
    ]
    histograms = skew_join(counts, stratum_sizes, "stratum", nulls_match=True).groupBy(
        *group_keys, "level"
    )
    histograms = histograms.agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    ).groupBy("stratum", "pooled")
    histograms = histograms.agg(
        F.collect_list(F.array("level", "good", "bad")).alias("cells")
    )

    def calibrate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            bins, (good_counts, bad_counts) = np.array(row["cells"]).T, np.zeros(
                (2, config.levels + 1), np.int64
            )
            good_counts[bins[0]], bad_counts[bins[0]] = bins[1:]
            level = choose_level(good_counts, bad_counts, config.risk, alpha)
            n_rejected = good_counts[1 : level + 1].sum()
            row |= {
                "level": level,
                "n_good": good_counts.sum(),
                "n_rejected": n_rejected,
            }
            row["p_value"] = binomial_cdf(n_rejected, good_counts.sum(), config.risk)
            yield {name: [value] for name, value in row.items()}

    schema = "stratum string, pooled boolean, level int, n_good long, n_rejected long, p_value double"
    return checkpoint(map_partitions(histograms, calibrate_partition, schema))


def _apply_rules(
    metrics: DataFrame, levels: DataFrame, config: RiskControl
) -> DataFrame:
    pooled_level = levels.where("pooled").agg(F.max("level")).first()[0] or 0
    stratum_levels = levels.where("NOT pooled").select("stratum", "level")
    level = F.coalesce("level", F.lit(pooled_level))
    rule_names = (
        F.when(rule.level(config.levels) <= level, rule.name) for rule in config.rules
    )
    failed = F.array_compact(F.array(*rule_names))
    result = skew_join(
        metrics, stratum_levels, "stratum", "left", nulls_match=True
    ).withColumn("failed_rules", failed)
    return result.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
