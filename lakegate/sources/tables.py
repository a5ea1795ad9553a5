"""Parquet tables of the lake, addressed by path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (a file or a folder)."""
    return spark.read.parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    order_by: Sequence[str | Column] = (),
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet, replacing what was at ``path`` so a rerun adds no rows.

    ``single_file`` writes exactly one data file.  The rows are computed in
    parallel first; one shuffle moves them into a single partition and, when
    ``order_by`` is given, they are sorted there, so the stored row order is that
    order.  Use it only for small results such as gold tables.
    ``partition_by`` writes one folder per value; with ``mode="overwrite"`` and
    dynamic partition overwrite only the partitions present in ``df`` are replaced.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
