"""Ranking and calendar time-series operators over aggregated counts.

All of them run after the grouping that produced the counts, so a window's
partition holds one group's periods (or candidates), never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered from 1.

    The filter on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def previous_period(df: DataFrame, keys: Sequence[str], index: str, value: str, alias: str, periods: int = 1) -> DataFrame:
    """Add the ``value`` of the period ``periods`` before, 0 when that period has no row."""
    w = Window.partitionBy(*keys).orderBy(index).rangeBetween(-periods, -periods)
    return df.withColumn(alias, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long"))


def rolling_sum(df: DataFrame, keys: Sequence[str], index: str, value: str, alias: str, width: int) -> DataFrame:
    """Sum of ``value`` over this period and the ``width - 1`` before it; missing periods count 0."""
    w = Window.partitionBy(*keys).orderBy(index).rangeBetween(-(width - 1), 0)
    return df.withColumn(alias, F.sum(value).over(w).cast("long"))


def trailing_stats(df: DataFrame, keys: Sequence[str], index: str, value: str, width: int) -> DataFrame:
    """Mean and population standard deviation of the ``width`` periods before each row.

    Periods without a row count as 0.  Sums of the value and of its square over
    a range frame give the moments exactly in integers; missing periods add
    nothing to either sum.
    """
    w = Window.partitionBy(*keys).orderBy(index).rangeBetween(-width, -1)
    s = F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long")
    q = F.coalesce(F.sum(F.col(value) * F.col(value)).over(w), F.lit(0)).cast("long")
    var_num = (F.lit(width) * q - s * s).cast("double")
    return df.withColumn("_mean", s.cast("double") / F.lit(float(width))).withColumn(
        "_sd", F.sqrt(F.greatest(var_num, F.lit(0.0))) / F.lit(float(width))
    )
