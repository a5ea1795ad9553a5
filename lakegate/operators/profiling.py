"""Column profiling operators: long (column, value) views and per-column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.operators import series
from lakegate.operators.cleaning import quoted


def cells(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (row, column) with the column's name and text value (an unpivot).

    The unpivot is a projection inside the scan stage, so aggregates after it
    still combine partially before any shuffle.
    """
    return df.select(*[quoted(i) for i in ids], *[quoted(c).cast("string").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), name, value
    )


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: non-NULL cells, distinct non-NULL values, shortest and longest value (code points).

    Values are first reduced to distinct (column, value) counts, then summarised
    per column, so no task ever sees a whole column.
    """
    cols = list(columns or df.columns)
    distinct = cells(df, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = distinct.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("non_null"),
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.min(F.char_length("value")).cast("int").alias("min_length"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_length",
        "max_length",
    )


def value_frequencies(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each column, ties by value.

    Counting is a partial aggregate; the ranking keeps ``k`` rows per column in
    every task before the shuffle (a partial group limit), so a column with
    millions of distinct values never reaches one task whole.
    """
    counts = cells(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cells")
    )
    top = series.top_k_per_group(counts, ["column_name"], [F.desc("cells"), F.asc("value")], k)
    return top.select("column_name", F.col("rank").cast("int"), "value", "cells")
