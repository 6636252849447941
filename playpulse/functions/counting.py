"""Counting and ratio expressions shared by the per-date reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Buckets of an account sketch as a power of two: about 2% relative standard deviation in at most 2 KB.
SKETCH_BITS = 11


def count_accounts(condition: Column, approx: bool = False, key: str = "account_id") -> Column:
    """Number of accounts meeting `condition`.

    The account-day panel has at most one row per account and date, so within a
    date a conditional row count is an exact distinct count and needs no
    de-duplicating Expand. With `approx=True` it is estimated by a sketch.
    """
    return sketched_count(account_sketch(condition, key)) if approx else F.count_if(condition)


def account_sketch(condition: Column, key: str = "account_id") -> Column:
    """A HyperLogLog sketch of the accounts meeting `condition`. Sketches of several dates can be united later."""
    return F.hll_sketch_agg(F.when(condition, F.col(key)), F.lit(SKETCH_BITS))


def sketched_count(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0).cast("bigint"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL unless the denominator is above 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d > 0, n.cast("double") / d.cast("double"))
