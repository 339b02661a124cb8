"""Column expressions over an array of logits, indexed by zero-based class ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of per array element."""
    return F.transform(F.array(value), func)[0]


def _shifted_logsumexp(scores: Column, max_score: Column) -> Column:
    """Compute ln(sum(exp(scores - max_score))). Subtracting the maximum prevents overflow."""
    return F.log(
        F.aggregate(
            scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
        )
    )


def _max_score(scores: Column) -> Column:
    return F.array_max(scores).cast("double")


def log_softmax(scores: Column) -> Column:
    """Return the log-probability of every class, in double precision."""

    def normalize(max_score: Column) -> Column:
        return _evaluate_once(
            _shifted_logsumexp(scores, max_score),
            lambda logsumexp: F.transform(
                scores, lambda score: score - max_score - logsumexp
            ),
        )

    return _evaluate_once(_max_score(scores), normalize)


def top_class(scores: Column) -> Column:
    """Return the highest-scoring class, breaking ties by lowest class ID."""
    return F.array_position(scores, F.array_max(scores)) - 1


def label_loss(scores: Column, label: Column) -> Column:
    """Return the negative log-likelihood of a known label."""
    label_score = F.get(scores, label.cast("int"))
    return _evaluate_once(
        _max_score(scores),
        lambda shift: _shifted_logsumexp(scores, shift) + (shift - label_score),
    )


def label_rank(scores: Column, label: Column) -> Column:
    """Return the one-based rank of a known label, breaking ties by lowest class ID."""

    def compute_rank(label_score: Column) -> Column:
        higher_ranked = F.filter(
            scores, lambda x, i: (x > label_score) | ((x == label_score) & (i < label))
        )
        return F.array_size(higher_ranked) + 1

    return _evaluate_once(F.get(scores, label.cast("int")), compute_rank)
