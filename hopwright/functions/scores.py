"""Arithmetic on floating-point scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, lit, sqrt, try_divide, zeroifnull

SCORE_PRECISION = 6


def round_score(score: Column | str) -> Column:
    """Round a score to remove summation-order error, so that ties are deterministic across runs."""
    return F.round(score, SCORE_PRECISION)


def ranking_order(score: str, tie_break: str = "id") -> list[Column]:
    """Return the sort order for a ranking: rounded score descending, then `tie_break` ascending."""
    return [round_score(score).desc(), asc(tie_break)]


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Aggregate two columns into their Euclidean distance, treating nulls as 0."""
    difference = zeroifnull(left) - zeroifnull(right)
    return sqrt(zeroifnull(F.sum(F.pow(difference, 2))))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
