"""Rule-based URL filtering with a fallback to logistic regression on hashed character n-grams.

Parsing, feature extraction, gradients and scoring all use built-in expressions. Classifying a table takes one
scan and no shuffle, because the rules and the fixed-size weight vector are literals in the query plan. This
scales to a few hundred rules; a long blocklist is better passed to the model as labelled URLs.
"""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    log1p,
    pmod,
    regexp_extract,
    sequence,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from linkrank.llm.expressions import bind_once
from linkrank.plans.adjacency import LOOP_SETTINGS, choose_partition_count
from linkrank.plans.lineage import store
from linkrank.session import scoped_settings

NGRAM_SIZES = (3, 4, 5)

# Spark locates a character by scanning from the start, so long strings are segmented before extracting n-grams.
SEGMENT_CHARS = 512


class Rule(NamedTuple):
    """A ``verdict`` (allow or block) for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        return _sigmoid(
            _margin(self.weights, _buckets(host, path, len(self.weights) - 1))
        )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path without query or fragment. Both are empty without ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest match as a struct of ``rule`` (host and path) and ``verdict``. Block rules win ties."""
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Label each ``url`` with its rule's ``verdict`` (default allow), to train a model that finds similar URLs."""
    verdict = longest_matching_rule(*parse_host_and_path("url"), rules)["verdict"]
    return pages.select("url", coalesce(verdict, lit("allow")).alias("verdict"))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 5000,
    num_buckets: int = 1 << 14,
    l2: float = 1e-4,
    max_passes: int = 25,
) -> UrlModel:
    """Train on a hash-based sample of at most ``max_examples`` distinct rows of ``url`` and ``verdict``.

    Rows whose verdict is neither allow nor block are ignored. Without examples every probability is 0.5.
    """
    valid = (
        labelled.select(*parse_host_and_path("url"), "verdict")
        .filter(col("verdict").isin("allow", "block"))
        .distinct()
    )
    sampled = valid.orderBy(xxhash64(*valid.columns), *valid.columns).limit(
        max_examples
    )
    features = _buckets(col("host"), col("path"), num_buckets)
    examples = store(
        sampled.select(
            features.alias("buckets"),
            (col("verdict") == "block").cast("int").alias("label"),
        )
    )
    example_count = max(1, examples.count())

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = col("margin")
        error = _sigmoid(col("margin")) - col("label")
        loss = (
            greatest(margin, lit(0.0))
            + log1p(exp(-F.abs(margin)))
            - margin * col("label")
        )
        is_intercept = col("bucket") == num_buckets
        totals = (
            examples.withColumns(
                {
                    "margin": _margin(weights, col("buckets")),
                    "norm": sqrt(F.size("buckets")),
                }
            )
            .select(
                "margin",
                "label",
                "norm",
                explode(array_append("buckets", num_buckets)).alias("bucket"),
            )
            .groupBy("bucket")
            .agg(
                F.sum(when(is_intercept, error).otherwise(error / col("norm"))),
                F.sum(when(is_intercept, loss)),
            )
        )
        value = l2 / 2 * weights @ weights
        gradient = l2 * weights
        for bucket, total_gradient, total_loss in totals.collect():
            gradient[bucket] += total_gradient / example_count
            value += (total_loss or 0.0) / example_count
        return value, gradient

    # Adaptive re-planning does not help on a bounded sample, and would log each pass's weights several times.
    partitions = choose_partition_count(labelled.sparkSession, example_count)
    with scoped_settings(
        labelled.sparkSession,
        LOOP_SETTINGS | {"spark.sql.shuffle.partitions": partitions},
    ):
        return UrlModel(
            _minimize(objective, np.zeros(num_buckets + 1), max_passes).tolist()
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    threshold: float = 0.5,
    carry: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Allow or block each ``url`` by its rule. If none matches, block when the model score exceeds ``threshold``.

    Returns one row per input row, including duplicates, with the ``carry`` columns, ``host``, ``path``, ``rule``
    (null if none matches), ``verdict`` and ``block_probability``. A null, empty or schemeless URL has an empty
    host and path and falls back to the model. URLs are never truncated, and empty input gives empty output.
    """
    host, path = col("host"), col("path")
    rule = longest_matching_rule(host, path, rules)
    predicted = when(col("block_probability") > threshold, "block").otherwise("allow")
    carry = [
        name
        for name in carry
        if name.lower() not in ("host", "path", "rule", "verdict", "block_probability")
    ]
    parsed = pages.select(*carry, *parse_host_and_path("url"))
    scored = parsed.withColumn("block_probability", model.block_probability(host, path))
    verdict = coalesce(rule["verdict"], predicted)
    return scored.select(
        *carry,
        host,
        path,
        rule["rule"].alias("rule"),
        verdict.alias("verdict"),
        "block_probability",
    )


def _buckets(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the hash bucket of every host and path n-gram, after wrapping each part in boundary markers."""

    def hash_part(name: str, part: Column) -> Column:
        def hash_segment(segment: Column) -> Column:
            def hash_ngrams_at(position: Column) -> Column:
                hashes = (
                    F.hash(lit(name), substring(segment, position, size))
                    for size in NGRAM_SIZES
                )
                return array(*(pmod(value, lit(num_buckets)) for value in hashes))

            last_position = least(length(segment) - 1, lit(SEGMENT_CHARS))
            return flatten(transform(sequence(lit(1), last_position), hash_ngrams_at))

        padded = concat(lit("^"), part, lit("$"))
        starts = sequence(lit(1), length(padded) - 1, lit(SEGMENT_CHARS))
        segments = transform(
            starts,
            lambda start: substring(padded, start, SEGMENT_CHARS + max(NGRAM_SIZES)),
        )
        return flatten(transform(segments, hash_segment))

    return concat(hash_part("host", host), hash_part("path", path))


def _margin(weights: Sequence[float], buckets: Column) -> Column:
    """Compute the log odds of blocking. Dividing by sqrt(n-gram count) keeps long URLs from dominating."""
    weight_array = split(
        lit(" ".join(f"{weight:.5f}" for weight in weights)), " "
    ).cast("array<double>")

    def scaled_sum(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda total, term: total + term) / sqrt(
            F.size(terms)
        )

    terms = bind_once(
        weight_array, lambda lookup: transform(buckets, lambda bucket: lookup[bucket])
    )
    return bind_once(terms, scaled_sum) + float(weights[-1])


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with backtracking line search, in at most ``max_passes`` evaluations."""
    value, gradient = objective(point)
    history, step_size = [], 1.0
    for _ in range(max_passes - 1):
        if np.linalg.norm(gradient) < 1e-3:
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(point + step)
        if new_value > value + 1e-4 * gradient @ step:
            step_size /= 2
            continue
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
        step_size = 1.0
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``history`` (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
