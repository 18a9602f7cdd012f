"""Quality rules with cutoffs calibrated by Learn then Test (Angelopoulos et al., 2021).

A rule rejects a text when a ratio, such as its symbol ratio, exceeds a cutoff. A quarter of the
labelled documents is used to propose the cutoffs and how far to tighten them per stratum. The rest
form the holdout set: in each stratum, increasingly strict cutoffs are tested on the good documents
with an exact binomial bound, until a test fails or the proposal is reached. Fixed-sequence testing
needs no multiple-testing correction, and a Bonferroni correction is applied across strata.

At the chosen confidence level, and in all strata simultaneously, the combined false rejection rate
among good documents that pass the base checks stays within the chosen limit. This assumes that the
holdout set is a random sample.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.llm.rows import skew_aware_left_join, with_label
from docklens.llm.text_counts import SHARES, share, text_counts
from docklens.session import register_module_by_value
from docklens.sources.scratch import materialize

register_module_by_value(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Multipliers for the proposed cutoffs, in test order (most lenient first).
LENIENCIES = [2 ** (step / 4) for step in range(16, -9, -1)]

_CUTOFF_STEPS = 200
_PROPOSAL_SPLIT_MODULUS = 4
_FALSE_REJECTION_COST = 20
_MIN_GAIN = 0.05
_CALIBRATED_STRATA_SCHEMA = (
    "stratum struct<value: string>, leniency double, risk_bound double"
)


@dataclass(frozen=True)
class Calibration:
    """The proposed cutoff for each selected rule, and one row per stratum that passed a test.

    For each ``stratum``, ``strata`` holds its cutoff multiplier, ``leniency``, and the upper
    confidence bound on its false rejection rate, ``risk_bound``.
    """

    cutoffs: Mapping[str, float]
    strata: DataFrame


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate the rules on ``labels.quality`` and apply them to each document's full text.

    Returns one row per input row: ``doc_id``, its ``text_counts``, ``base_failed`` (under 50 words,
    or over half of them in repeated trigrams), ``kept``, ``broken_rules``, and its ``stratum``
    with that stratum's ``leniency`` and ``risk_bound``.

    Null or empty text fails the base checks. A ratio equal to its cutoff passes. Null is a separate
    stratum. If a stratum has too few labels for a guarantee, only the base checks apply and
    ``leniency`` is null. Null and conflicting labels are ignored. Rows with a null id are still
    evaluated. Duplicate rows get the same result and count once in calibration. Empty input
    returns an empty result, and extra columns are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    counts = F.col("counts")
    base_failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    counts_df = materialize(
        docs.select(
            "doc_id",
            F.struct(F.col(stratum).cast("string").alias("value")).alias("stratum"),
            text_counts(F.col("text")).alias("counts"),
        )
    )
    examples = materialize(
        with_label(counts_df.filter(~base_failed).distinct(), labels, "quality")
    )
    calibration = calibrate(examples, max_false_rejection, confidence)

    stratum_sizes = counts_df.groupBy("stratum").agg(F.count("*").alias("members"))
    strata = materialize(calibration.strata.join(stratum_sizes, "stratum"))
    violations = [
        F.when(ratio > F.col("leniency"), rule)
        for rule, ratio in _cutoff_ratios(calibration.cutoffs).items()
    ]
    broken_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return skew_aware_left_join(
        counts_df, strata, ["stratum"], weight="members", spread="doc_id"
    ).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(broken_rules) == 0)).alias("kept"),
        broken_rules.alias("broken_rules"),
        F.col("stratum.value").alias("stratum"),
        "leniency",
        "risk_bound",
    )


def calibrate(
    examples: DataFrame, max_false_rejection: float, confidence: float
) -> Calibration:
    """Propose and test cutoffs on rows of ``doc_id``, ``stratum``, ``counts`` and ``label``."""
    in_proposal_split = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_PROPOSAL_SPLIT_MODULUS)) == 0
    )
    cutoffs = _propose_cutoffs(examples.filter(in_proposal_split))
    max_ratio = F.array_max(F.array(F.lit(0.0), *_cutoff_ratios(cutoffs).values()))
    is_holdout_positive = ~in_proposal_split & (F.col("label") == 1)
    rejection_gain = (
        F.when(~in_proposal_split, 0)
        .when(F.col("label") == 1, -_FALSE_REJECTION_COST)
        .otherwise(1)
    )
    rejections = [F.col("worst") > leniency for leniency in LENIENCIES]
    stratum_stats = materialize(
        examples.withColumn("worst", max_ratio)
        .groupBy("stratum")
        .agg(
            F.count_if(is_holdout_positive).alias("size"),
            F.array(
                *[
                    F.count_if(is_holdout_positive & is_rejected)
                    for is_rejected in rejections
                ]
            ).alias("rejected"),
            F.array(
                *[
                    F.sum(rejection_gain * is_rejected.cast("int"))
                    for is_rejected in rejections
                ]
            ).alias("gains"),
        )
        .filter(F.col("size") > 0)
    )
    error = (1 - confidence) / max(stratum_stats.count(), 1)
    strata = stratum_stats.mapInArrow(
        partial(_calibrate_strata, max_false_rejection, error),
        _CALIBRATED_STRATA_SCHEMA,
    )
    return Calibration(cutoffs, strata.filter(F.col("leniency").isNotNull()))


def binomial_upper_bound(events: int, trials: int, error: float) -> float:
    """Return the Clopper-Pearson upper bound on the event rate at significance level ``error``."""
    event_counts = np.arange(events + 1)
    log_binomials = np.append(
        0, np.cumsum(np.log((trials - event_counts[:-1]) / event_counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        log_pmf = (
            log_binomials
            + event_counts * np.log(rate)
            + (trials - event_counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > error else (low, rate)
    return high


def _cutoff_ratios(cutoffs: Mapping[str, float]) -> dict[str, Column]:
    return {
        rule: share(F.col("counts"), rule) / cutoff for rule, cutoff in cutoffs.items()
    }


def _propose_cutoffs(examples: DataFrame) -> dict[str, float]:
    """Return the highest-gain cutoff for each rule with enough gain, taking the median of ties.

    Gain is the rejection rate on low-quality documents minus the cost-weighted rejection rate on
    good ones, so an uninformative rule gains nothing regardless of class imbalance.
    """
    buckets = [F.ceil(share(F.col("counts"), rule) * _CUTOFF_STEPS) for rule in SHARES]
    histogram = (
        examples.select("label", F.posexplode(F.array(*buckets)).alias("rule", "step"))
        .groupBy("label", "rule", "step")
        .count()
    )
    counts = np.zeros((2, len(SHARES), _CUTOFF_STEPS + 1), np.int64)
    for label, rule, bucket, count in histogram.collect():
        counts[label, rule, bucket] = count
    totals = counts.sum(axis=2, keepdims=True)
    true_rejection_rates, false_rejection_rates = (
        totals - counts.cumsum(axis=2)
    ) / totals.clip(min=1)
    cutoffs = {}
    for rule, gains in zip(
        SHARES,
        (true_rejection_rates - _FALSE_REJECTION_COST * false_rejection_rates)[:, 1:],
    ):
        if gains.max() >= _MIN_GAIN:
            best_buckets = np.flatnonzero(gains == gains.max()) + 1
            cutoffs[rule] = int(best_buckets[len(best_buckets) // 2]) / _CUTOFF_STEPS
    return cutoffs


def _calibrate_strata(max_risk: float, error: float, batches):
    """Yield each stratum's proposed leniency, or the last before its bound exceeds ``max_risk``."""

    def select_leniency(
        size: int, rejected: list[int], gains: list[int]
    ) -> dict[str, float]:
        baseline_index = LENIENCIES.index(1)
        last_passed = {}
        proposed_index = baseline_index + np.argmax(gains[baseline_index:])
        for leniency, num_rejected in zip(LENIENCIES[: proposed_index + 1], rejected):
            bound = (
                binomial_upper_bound(num_rejected, size, error)
                if num_rejected < max_risk * size
                else 1
            )
            if bound > max_risk:
                break
            last_passed = {"leniency": leniency, "risk_bound": bound}
        return last_passed

    schema = pa.schema({"leniency": pa.float64(), "risk_bound": pa.float64()})
    for batch in batches:
        results = [
            select_leniency(**row) for row in batch.drop_columns("stratum").to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, schema).add_column(
            0, "stratum", batch["stratum"]
        )
