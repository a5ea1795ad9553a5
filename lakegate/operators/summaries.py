"""Filters, numeric casts, grouped counts and means, and sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions.numbers import as_number, is_positive_whole, truncated_value
from lakegate.operators.cleaning import quoted


def require_present(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every named column is not NULL (pushed down to Parquet)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & quoted(c).isNotNull()
    return df.where(cond)


def number(c: Column, truncate: bool = False) -> Column:
    """Numeric text as DOUBLE; ``truncate`` rounds toward zero first."""
    return truncated_value(c) if truncate else as_number(c)


def require_positive(df: DataFrame, column: str, truncate: bool = False) -> DataFrame:
    """Keep rows whose numeric text is above zero; non-numeric text is dropped."""
    if truncate:
        return df.where(is_positive_whole(quoted(column)))
    return df.where(number(quoted(column), truncate) > 0)


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per group (a partial aggregate in every task, then one shuffle)."""
    return df.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias(alias))


def mean_by(df: DataFrame, keys: Sequence[str], column: str, alias: str = "mean") -> DataFrame:
    """Unrounded mean of the numeric text of ``column`` per group."""
    return df.groupBy(*[quoted(k) for k in keys]).agg(F.avg(as_number(quoted(column))).alias(alias))


def sort_desc(df: DataFrame, column: str, ties: Sequence[str] = ()) -> DataFrame:
    """Sort by ``column`` descending, then by ``ties`` ascending."""
    return df.orderBy(F.desc(column), *[F.asc(t) for t in ties])


def share_of_total(counts: DataFrame, count_column: str, alias: str = "share") -> DataFrame:
    """Add each row's share of the column total.

    The total is one scalar; it is computed from the (already aggregated) counts
    and inlined, so no global window pulls every group into one task.
    """
    total = counts.agg(F.sum(count_column)).first()[0] or 0
    return counts.withColumn(alias, F.try_divide(F.col(count_column).cast("double"), F.lit(float(total))))
