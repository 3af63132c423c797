"""Allow or block URLs using explicit rules, falling back to a lexical classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path. It is
applied as a single expression of built-in Spark functions, with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.randomness import DEFAULT_SEED, random_bits
from chalkline.llm.adam import minimize
from chalkline.llm.corpus import with_struct_fields

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
N_BUCKETS = 2**16
MAX_EXAMPLES = 20_000

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def probability(self, host: Column, path: Column) -> Column:
        """Return the probability that the URL should be blocked."""
        weights_csv = ",".join(f"{weight:.4g}" for weight in self.weights)
        weights = F.split(F.lit(weights_csv), ",").cast("array<double>")

        def accumulate(acc: Column, bucket: Column) -> Column:
            return F.array(acc[0] + weights[bucket], acc[1] + 1)

        def log_odds(acc: Column) -> Column:
            return self.intercept + acc[0] / F.sqrt(F.greatest(acc[1], F.lit(1.0)))

        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    _ngram_buckets(host, path), F.lit([0.0, 0.0]), accumulate, log_odds
                )
            )
        )


def with_host_and_path(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (ASCII-lowercased) and ``path`` columns.

    The host starts after the first ``://`` and ends at ``/``, ``?`` or ``#``. The path ends at
    ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return with_struct_fields(df, F.struct(host.alias("host"), path.alias("path")))


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l2_penalty: float = 0.02,
    steps: int = 200,
) -> UrlModel:
    """Fit the classifier on ``url`` and ``blocked`` columns, with L2-regularized weights.

    Drops rows with nulls and randomly samples at most ``max_examples`` distinct rows.
    If there are no blocked examples, the resulting model blocks nothing.
    """
    examples = labelled_df.select("url", "blocked").dropna().distinct()
    examples = examples.orderBy(random_bits(DEFAULT_SEED, "url", "blocked")).limit(
        max_examples
    )
    features = _ngram_buckets(F.col("host"), F.col("path"))
    examples = with_host_and_path(examples).select(features, "blocked").collect()

    sizes = np.array([len(buckets) for buckets, _ in examples], int)
    labels = np.array([blocked for _, blocked in examples], float)
    buckets = np.array(
        [bucket for url_buckets, _ in examples for bucket in url_buckets], int
    )
    used_buckets, col_indices = np.unique(buckets, return_inverse=True)
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    scale = 1 / np.sqrt(sizes.clip(1))
    weights = np.zeros(len(used_buckets))
    intercept = np.array([-1.0])

    def compute_gradients() -> list[np.ndarray]:
        log_odds = intercept + scale * np.bincount(
            row_indices, weights[col_indices], len(sizes)
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - labels
        loss_gradient = np.bincount(
            col_indices, (errors * scale)[row_indices], len(used_buckets)
        )
        return [loss_gradient + l2_penalty * weights, errors.sum()]

    minimize([weights, intercept], compute_gradients, steps, rate=0.2)
    return UrlModel(np.bincount(used_buckets, weights, N_BUCKETS), float(intercept[0]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (or null), ``verdict`` and ``score``.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, the URL is blocked when its score is at least ``threshold``. Null or unparseable URLs
    have no n-grams and are scored by the intercept alone. Duplicate rows get the same verdict, and
    empty input gives empty output.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = verdict = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.host + r.path))):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = F.when(matches, rule.host + rule.path).otherwise(matched_rule)
        verdict = F.when(matches, rule.verdict).otherwise(verdict)
    score = model.probability(host, path)
    result = F.struct(
        matched_rule.alias("rule"), verdict.alias("verdict"), score.alias("score")
    )
    model_verdict = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    scored = with_struct_fields(with_host_and_path(pages), result)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _ngram_buckets(host: Column, path: Column) -> Column:
    """Return the hash bucket of every character n-gram in the lowercased host and path.

    Punctuation and string boundaries are normalized to a single delimiter, so a word produces the
    same n-grams regardless of its position.
    """
    parts = [F.concat(F.lit("."), F.lower(part), F.lit(".")) for part in (host, path)]
    parts = [F.regexp_replace(part, r"[^\p{L}\p{N}]+", ".") for part in parts]
    ngram_patterns = [F.lit(f"(?=(.{{{size}}}))") for size in NGRAM_SIZES]
    ngrams = [
        F.regexp_extract_all(part, pattern, 1)
        for part in parts
        for pattern in ngram_patterns
    ]
    return F.transform(
        F.concat(*ngrams), lambda ngram: F.pmod(F.hash(ngram), N_BUCKETS)
    )
