"""Aggregate expressions shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_of_total(groups: DataFrame, count_col: str) -> Column:
    """Return each group's ``count_col`` divided by the sum over all ``groups``.

    The sum is a scalar subquery, which unlike a global window leaves the groups distributed.
    """
    return F.col(count_col) / groups.agg(F.sum(count_col)).scalar()


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``; 0 if none match."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def percentiles_ms(duration: Column | str, percents: Sequence[int]) -> list[Column]:
    """Return columns such as ``p99_ms`` from one mergeable sketch with at most 0.1% rank error."""
    estimates = F.percentile_approx(
        duration, [percent / 100 for percent in percents], 2_000
    )
    return [
        estimates[index].alias(f"p{percent}_ms")
        for index, percent in enumerate(percents)
    ]
