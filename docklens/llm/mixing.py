"""Temperature mixing: sample sources in proportion to a power of their token shares.

An exponent of 1 keeps the natural shares, and 0 weights all sources equally. The exponent is
bisected until the weights reach a target entropy or the smallest source reaches the epoch limit.
Each source is then split into blocks, which are reshuffled every epoch and read until its token
budget is exhausted. Only DataFrame functions are used, and not even the list of sources is
collected to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.llm.rows import (
    document_key,
    skew_aware_left_join,
    select_documents,
    stepwise,
)
from docklens.llm.words import WORD_PATTERN
from docklens.operators.scans import with_preceding_aggregates
from docklens.sources.scratch import materialize, materialize_with_metrics

# One pass over the sources evaluates every midpoint the next five bisection steps could need.
_BISECTION_STEPS_PER_PASS = 5
_BISECTION_PASSES = 4
# Number of leading hash bits used to slice an epoch's shuffled blocks for the prefix sum.
_SLICE_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a data mixture.

    ``entropy_bits`` is the target entropy of the weights. If unset, ``flattening`` interpolates
    the target from the entropy of the natural shares to that of uniform weights. No source is read
    more than ``max_epochs`` times, even if that misses the target. ``budget`` is the number of
    tokens to sample and defaults to the corpus size.
    """

    flattening: float = 0.9
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs and block_tokens must be positive, budget not negative"
            )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents so that each ``source`` contributes its temperature-scaled token share.

    ``tokens`` is a document's token count, clamped to at least 1; it defaults to the word count
    plus an end-of-document token. Returns one row per sample: ``doc_id``, ``source``, ``n_tokens``,
    ``epoch``, ``block``, the source's ``weight`` and ``budget``, the ``exponent``, the row key
    ``doc``, and ``progress`` (the fraction of the budget consumed before the sample). Ordering by
    ``progress`` interleaves the sources evenly.

    Documents are never truncated, so a source falls short of its budget by less than one document
    and never exceeds it. A null source is a separate source, and null text is treated as empty.
    Duplicate rows are sampled independently, and IDs may be null or non-unique. Sampling is
    deterministic for the same rows and seed. Empty input gives an empty result, and extra columns
    are ignored.
    """
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) + 1
    doc_sizes = docs.select(
        document_key("text", "source"),
        F.struct("source").alias("origin"),
        F.greatest(tokens.cast("long"), F.lit(1)).alias("n_tokens"),
    )
    with stepwise(docs.sparkSession, "mixing") as scratch_dir:
        doc_sizes = materialize(doc_sizes, scratch_dir)
        sources, metrics = materialize_with_metrics(
            doc_sizes.groupBy("origin").agg(
                F.sum("n_tokens").alias("supply"), F.count("*").alias("documents")
            ),
            scratch_dir,
            total=F.sum("supply"),
        )
        exponent, budgets = _compute_source_budgets(
            sources, metrics["total"] or 0, config
        )
        shuffle_key = F.xxhash64("doc", F.lit(config.seed))
        block_window = Window.partitionBy("origin", "block").orderBy(shuffle_key, "doc")
        doc_blocks = materialize(
            skew_aware_left_join(
                doc_sizes, budgets, ["origin"], weight="documents", spread="doc"
            )
            .withColumn(
                "block",
                F.pmod(shuffle_key, F.ceil(F.col("supply") / config.block_tokens)),
            )
            .withColumn(
                "end",
                F.sum("n_tokens").over(
                    block_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
        )
    cumulative_tokens = F.col("spent") + F.col("end")
    return (
        doc_blocks.join(
            _expand_block_epochs(doc_blocks, config.seed), ["origin", "block"]
        )
        .filter(cumulative_tokens <= F.col("budget"))
        .select(
            "doc.doc_id",
            "origin.source",
            "n_tokens",
            "epoch",
            "block",
            ((cumulative_tokens - F.col("n_tokens")) / F.col("budget")).alias(
                "progress"
            ),
            "weight",
            "budget",
            F.lit(exponent).alias("exponent"),
            "doc",
        )
    )


def sample_mixed_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``mix_sources`` samples it."""
    return select_documents(
        docs, mix_sources(docs, config, tokens), document_key("text", "source")
    )


@dataclass(frozen=True)
class _TemperedWeightStats:
    """Normalizing constant, entropy and maximum weight-to-share ratio at one exponent."""

    normaliser: float
    entropy_bits: float
    boost: float


def _compute_tempered_stats(
    sources: DataFrame, total_tokens: int, exponents: list[float]
) -> dict[float, _TemperedWeightStats]:
    share = F.col("supply") / total_tokens
    raw_weight = F.pow(share, "exponent")
    aggregates = (
        sources.withColumn("exponent", F.explode(F.lit(exponents)))
        .groupBy("exponent")
        .agg(
            F.sum(raw_weight),
            F.sum(raw_weight * F.log2(raw_weight)),
            F.max(raw_weight / share),
        )
    )
    return {
        exponent: _TemperedWeightStats(
            weight_sum,
            math.log2(weight_sum) - weighted_log_sum / weight_sum,
            max_ratio / weight_sum,
        )
        for exponent, weight_sum, weighted_log_sum, max_ratio in aggregates.collect()
    }


def _compute_source_budgets(
    sources: DataFrame, total_tokens: int, config: MixtureConfig
) -> tuple[float, DataFrame]:
    """Return the exponent and the sources with ``weight`` and ``budget`` columns added."""
    budget = total_tokens if config.budget is None else config.budget
    exponent, normaliser = (
        _bisect_exponent(sources, total_tokens, budget, config)
        if total_tokens
        else (1.0, 1.0)
    )
    weight = F.pow(F.col("supply") / total_tokens, exponent) / normaliser
    max_tokens = F.floor(F.col("supply") * config.max_epochs)
    columns = {
        "weight": weight,
        "budget": F.least(F.round(weight * budget).cast("long"), max_tokens),
    }
    return exponent, sources.withColumns(columns)


def _bisect_exponent(
    sources: DataFrame, total_tokens: int, budget: int, config: MixtureConfig
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its normalizer."""
    if budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn in {config.max_epochs} epochs"
        )
    low, high, num_intervals = 0.0, 1.0, 1 << _BISECTION_STEPS_PER_PASS
    target_entropy = config.entropy_bits
    for _ in range(_BISECTION_PASSES):
        stats = _compute_tempered_stats(
            sources,
            total_tokens,
            [low + (high - low) * n / num_intervals for n in range(num_intervals + 1)],
        )
        if target_entropy is None:
            natural_entropy = stats[1.0].entropy_bits
            uniform_entropy = stats[0.0].entropy_bits
            target_entropy = natural_entropy + config.flattening * (
                uniform_entropy - natural_entropy
            )
        for _ in range(_BISECTION_STEPS_PER_PASS):
            mid = (low + high) / 2
            epochs = stats[mid].boost * budget / total_tokens
            exceeds_limits = (
                stats[mid].entropy_bits > target_entropy or epochs > config.max_epochs
            )
            low, high = (mid, high) if exceeds_limits else (low, mid)
    return high, stats[high].normaliser


def _expand_block_epochs(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and ``epoch``, with its source's preceding tokens as ``spent``."""
    last_epoch = F.expr("(budget - 1) div supply")
    block_epochs = (
        doc_blocks.groupBy("origin", "block", "supply", "budget")
        .agg(F.max("end").alias("size"))
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.greatest(last_epoch, F.lit(0))))
        )
    )
    shuffle_key = F.xxhash64("origin", "epoch", "block", F.lit(seed))
    permuted = with_preceding_aggregates(
        block_epochs,
        ["origin", "epoch"],
        order=F.struct(shuffle_key, "block"),
        slice_no=F.shiftright(shuffle_key, 64 - _SLICE_BITS),
        before=(F.sum, "size"),
    )
    token_offset = F.col("epoch") * F.col("supply") + F.coalesce("before", F.lit(0))
    return permuted.select("origin", "block", "epoch", token_offset.alias("spent"))
