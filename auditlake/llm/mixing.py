"""Temperature-based sampling of data sources to a token budget.

A source's weight is its fraction of the tokens raised to an exponent, then normalized. An exponent of 1
keeps the original distribution, and 0 weights all sources equally. Bisection finds the largest exponent
that reaches the target entropy, unless that would repeat a source for more epochs than allowed.

Each source's documents are hashed into blocks. Every epoch visits the source's blocks in a new
pseudo-random order until its token budget is exhausted. Only blocks are sorted across a source, and that
sort is distributed for large sources, so no task holds an entire source.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, pmod, regexp_count, xxhash64

from auditlake.llm.expressions import WORD_PATTERN, text_or_empty
from auditlake.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    doc_id,
    document_key,
    materialize,
    pack_row_struct,
)
from auditlake.operators.joins import skew_aware_join
from auditlake.operators.ordered import OrderedGroups

_BISECTION_ITERATIONS = 50


class MixConfig(NamedTuple):
    """Configuration for a data mix."""

    #: Sets the target entropy by interpolating between the original source distribution (0) and uniform (1).
    flattening: float = 0.75
    #: Target entropy in bits. Overrides ``flattening`` if set.
    target_entropy: float | None = None
    #: Maximum number of epochs over the smallest source. Takes precedence over the target entropy.
    max_epochs: float = 4.0
    #: Total token budget. Defaults to the size of the corpus.
    total_tokens: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0
    #: Name of a column with token counts. If unset, word counts are used.
    token_column: str | None = None


class Temperature(NamedTuple):
    """Sampling parameters: a source with n tokens gets the fraction n ** exponent / normaliser of ``total_tokens``."""

    exponent: float
    normaliser: float
    total_tokens: float


def solve_temperature(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixConfig
) -> Temperature:
    """Find the exponent for a corpus in which ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
    sizes = sizes.astype(np.float64)
    corpus_tokens = float(source_counts @ sizes)
    total_tokens = corpus_tokens if config.total_tokens is None else config.total_tokens
    if not len(sizes):
        return Temperature(1.0, 1.0, total_tokens)
    if total_tokens > config.max_epochs * corpus_tokens:
        raise ValueError(
            f"{config.max_epochs} epochs of {corpus_tokens:.0f} tokens can't fill a mix of {total_tokens:.0f}."
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -float(source_counts @ (weights(exponent) * np.log2(weights(exponent))))

    target_entropy = config.target_entropy
    if target_entropy is None:
        target_entropy = entropy(1) + config.flattening * (entropy(0) - entropy(1))
    entropy_exponent = _bisect(
        lambda exponent: entropy(exponent) >= target_entropy, good=0.0, wanted=1.0
    )
    epoch_limit_exponent = _bisect(
        lambda exponent: (weights(exponent) * total_tokens / sizes).max()
        <= config.max_epochs,
        good=1.0,
        wanted=0.0,
    )
    exponent = max(entropy_exponent, epoch_limit_exponent)
    return Temperature(exponent, float(source_counts @ sizes**exponent), total_tokens)


def _bisect(predicate: Callable[[float], bool], good: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies a monotonic predicate, falling back to ``good``."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (good + wanted) / 2
        good, wanted = (midpoint, wanted) if predicate(midpoint) else (good, midpoint)
    return good


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled. Requires a ``source`` column.

    Each row has ``doc_id``, ``source``, the zero-based ``epoch``, ``n_tokens``, the ``offset`` of its first
    token in the source's stream, and the source's ``weight`` and ``budget``. ``progress`` is the offset as a
    fraction of the budget; sorting by it interleaves the sources in proportion to their weights. A document
    is sampled if it starts within the budget, so documents are never truncated.

    Null is treated as a separate source. Documents without tokens, including null and empty texts, are never
    sampled. Sources of equal size get equal weights. Null ids are allowed, and rows with the same id, source
    and text are sampled together. Other columns are ignored, and empty input gives an empty result. The plan
    is deterministic for a given seed, regardless of partitioning.
    """
    token_counts = materialize(
        documents.select(doc_id(), *_source_key_columns(), _token_count(config))
    )
    return skew_aware_join(
        token_counts,
        _sample_documents(token_counts, config),
        "source",
        *DOCUMENT_KEY_COLUMNS,
        match_nulls=True,
    ).selectExpr(
        "doc_id",
        "source",
        "epoch",
        "n_tokens",
        "offset",
        "offset / budget AS progress",
        "weight",
        "budget",
    )


def mix_sources(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` samples it, with all columns unchanged."""
    samples = _sample_documents(
        materialize(documents.select(*_source_key_columns(), _token_count(config))),
        config,
    ).select("source", *DOCUMENT_KEY_COLUMNS)
    keyed_docs = documents.select(pack_row_struct(), *_source_key_columns())
    return skew_aware_join(
        keyed_docs,
        materialize(samples),
        "source",
        *DOCUMENT_KEY_COLUMNS,
        match_nulls=True,
    ).select("row.*")


def _source_key_columns() -> list[Column]:
    return [col("source").cast("string").alias("source"), *document_key()]


def _token_count(config: MixConfig) -> Column:
    n_tokens = (
        col(config.token_column)
        if config.token_column
        else regexp_count(text_or_empty(), lit(WORD_PATTERN))
    )
    return n_tokens.cast("long").alias("n_tokens")


def _compute_source_budgets(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``size``, ``weight`` and ``budget``."""
    sizes = materialize(
        token_counts.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    )
    # Safe to collect: n tokens allow fewer than sqrt(2n) distinct sizes, regardless of the number of sources.
    histogram = sizes.groupBy("size").count().toArrow().sort_by("size")
    temperature = solve_temperature(
        histogram["size"].to_numpy(), histogram["count"].to_numpy(), config
    )
    weight = F.pow("size", lit(temperature.exponent)) / temperature.normaliser
    return sizes.withColumns(
        {
            "weight": weight,
            "budget": F.round(weight * temperature.total_tokens).cast("long"),
        }
    )


def _sample_documents(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    token_counts = token_counts.where("n_tokens > 0")
    budgets = _compute_source_budgets(token_counts, config)
    block_window = Window.partitionBy("source", "block").orderBy(
        "lot", *DOCUMENT_KEY_COLUMNS
    )
    block_assignments = materialize(
        skew_aware_join(token_counts, budgets, "source", match_nulls=True)
        .withColumn("lot", xxhash64(lit(config.seed), *DOCUMENT_KEY_COLUMNS))
        .withColumn("block", pmod("lot", ceil(col("size") / config.block_tokens)))
        .groupBy(
            "source", "size", "weight", "budget", "block", "lot", *DOCUMENT_KEY_COLUMNS
        )
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("inset", F.sum("tokens").over(block_window) - col("tokens"))
    )
    block_schedule = materialize(
        block_assignments.groupBy("source", "size", "budget", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "epoch", expr("explode(sequence(0L, greatest(budget - 1, 0) DIV size))")
        )
        .withColumn("turn", xxhash64(lit(config.seed), "source", "epoch", "block"))
    )
    block_schedule = OrderedGroups.of(
        block_schedule, ["source"], ["epoch", "turn", "block"]
    ).with_running_total("end", "tokens")
    block_offsets = (
        block_schedule.rows()
        .selectExpr("source", "block", "epoch", "end - tokens AS start")
        .where("start < budget")
    )
    return (
        skew_aware_join(
            block_assignments, block_offsets, "source", "block", match_nulls=True
        )
        .selectExpr(
            "source",
            *DOCUMENT_KEY_COLUMNS,
            "epoch",
            "start + inset AS offset",
            "weight",
            "budget",
        )
        .where("offset < budget")
    )
