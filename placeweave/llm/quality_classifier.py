"""Hierarchical empirical Bayes quality scoring that combines text-level and site-level evidence.

The rate of high-quality documents varies by host around a global rate, and by path around the
host rate. The variance at each level is estimated from the corpus with a nested ANOVA of the
classifier's probabilities. These variances determine how many documents a site needs before its
observed rate outweighs the prior from the parent level.

Texts are never persisted, so they are scored twice: for the site aggregates and for the output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    signum,
    struct,
    when,
)

from placeweave.llm.frames import with_lookup_columns, with_struct_fields
from placeweave.llm.text_classifier import TextClassifier
from placeweave.llm.words import NON_WHITESPACE_PATTERN, text_or_empty
from placeweave.operators.skew import lookup_join
from placeweave.schemas import require_columns
from placeweave.sources.scratch import checkpoint

# Bounds on prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9
# Clamp site priors away from 0 and 1 so that text evidence can always override them.
MIN_PRIOR = 1e-4


@dataclass(frozen=True)
class SitePriors:
    """Global rate of high-quality documents and the prior strength (pseudo-count) per level."""

    rate: float
    host_strength: float
    path_strength: float


def classify(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add each document's posterior quality probability and the intermediate estimates.

    ``path`` identifies a section of a ``host``, such as the first URL path segment. Added columns:

    - ``text_quality``: the classifier's probability, based only on the full text.
    - ``host_quality``: the rate on the host's other paths, shrunk toward the global rate.
    - ``path_quality``: the rate of the path's other documents, shrunk toward ``host_quality``.
    - ``quality``: the posterior, with ``path_quality`` as the prior and the text as the evidence.
    - ``kept``: whether ``quality`` is at least ``min_quality``.

    Null, empty and blank texts get quality 0 and are excluded from site statistics. A null host or
    path is treated as a regular key. Duplicate rows are each counted and get the same score.
    """
    require_columns(docs, ["text"], "documents")
    site_key = struct(struct(host.alias("name")).alias("host"), path.alias("path"))
    log_odds = greatest(least(classifier.log_odds(), lit(30.0)), lit(-30.0))
    probability = when(
        text_or_empty().rlike(NON_WHITESPACE_PATTERN), 1 / (1 + exp(-log_odds))
    ).otherwise(0.0)
    scored = with_struct_fields(docs, struct(probability.alias("text_quality")))

    path_stats = checkpoint(
        scored.filter("text_quality > 0")
        .groupBy(site_key.alias("key"))
        .agg(
            count("*").cast("double").alias("n"),
            F.sum("text_quality").alias("good"),
            F.sum(F.pow("text_quality", 2)).alias("squares"),
        )
        .withColumn("host", col("key.host"))
    )
    host_stats = checkpoint(_aggregate_by_host(path_stats))
    priors = _estimate_priors(host_stats)
    host_totals = host_stats.selectExpr("host", "n AS host_n", "good AS host_good")
    site_stats = checkpoint(
        lookup_join(path_stats, host_totals, ["host"]).drop("host", "squares")
    )
    classified = with_lookup_columns(
        scored,
        site_key,
        site_stats,
        lambda stats: _posteriors(stats, priors, classifier),
    )
    return classified.withColumn("kept", col("quality") >= min_quality)


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    return path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "good", "squares")),
        count("*").alias("paths"),
        expr("sum(good * good / n) AS path_squares"),
        expr("sum(n * n) AS size_squares"),
    )


def _estimate_priors(host_stats: DataFrame) -> SitePriors:
    """Fit priors by method of moments from within-path, between-path and between-host variance."""
    sums = host_stats.selectExpr(
        "count(*) AS hosts",
        *(f"sum({name}) AS {name}" for name in host_stats.drop("host").columns),
        "sum(good * good / n) AS host_squares",
        "sum(size_squares / n) AS path_sizes",
        "sum(n * n) AS host_size_squares",
    ).first()
    if not sums.hosts:
        return SitePriors(0.5, MAX_STRENGTH, MAX_STRENGTH)

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares, 0) / weight if weight >= 1 else 0.0

    within_path_var = estimate_variance(
        sums.squares - sums.path_squares, sums.n - sums.paths
    )
    between_path_var = estimate_variance(
        sums.path_squares
        - sums.host_squares
        - (sums.paths - sums.hosts) * within_path_var,
        sums.n - sums.path_sizes,
    )
    explained = (sums.hosts - 1) * within_path_var
    explained += (sums.path_sizes - sums.size_squares / sums.n) * between_path_var
    between_host_var = estimate_variance(
        sums.host_squares - sums.good**2 / sums.n - explained,
        sums.n - sums.host_size_squares / sums.n,
    )

    def estimate_strength(between_var: float) -> float:
        return min(
            max(
                within_path_var / between_var if between_var else math.inf, MIN_STRENGTH
            ),
            MAX_STRENGTH,
        )

    return SitePriors(
        sums.good / sums.n,
        estimate_strength(between_host_var),
        estimate_strength(between_path_var),
    )


def _posteriors(
    stats: Column, priors: SitePriors, classifier: TextClassifier
) -> dict[str, Column]:
    """Build the posterior columns. Each level excludes the one below to avoid double counting."""

    def shrink_to_prior(
        quality_sum: Column, n: Column, prior: Column, strength: float
    ) -> Column:
        return coalesce((quality_sum + strength * prior) / (n + strength), prior)

    text_quality = col("text_quality")
    other_path_totals = stats.host_good - stats.good, stats.host_n - stats.n
    host_quality = shrink_to_prior(
        *other_path_totals, lit(priors.rate), priors.host_strength
    )
    path_quality = shrink_to_prior(
        stats.good - text_quality,
        stats.n - signum(text_quality),
        host_quality,
        priors.path_strength,
    )
    prior = greatest(least(path_quality, lit(1 - MIN_PRIOR)), lit(MIN_PRIOR))
    pos_weight = prior * text_quality / classifier.base_rate
    neg_weight = (1 - prior) * (1 - text_quality) / (1 - classifier.base_rate)
    return {
        "host_quality": host_quality,
        "path_quality": path_quality,
        "quality": pos_weight / (pos_weight + neg_weight),
    }
