"""Values of different columns that often occur together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.operators.cleaning import quoted
from lakegate.session import cut_lineage


def frequent_patterns(df: DataFrame, columns: Sequence[str], least: float) -> DataFrame:
    """Sets of two or more ``column=value`` items that at least the share ``least`` of all rows hold together.

    Returns items (ascending), cases, share and lift: the share divided by the
    product of the items' own shares.  Null is no item.  Rows are first reduced to
    counted combinations.  An item below ``least`` is in no pattern, so its value
    drops out, which leaves few combinations; every subset of the columns is then
    counted in one aggregation.  That is 2 to the number of columns, so use this for
    up to about a dozen.
    """
    counted = cut_lineage(df.groupBy(*[quoted(c) for c in columns]).agg(F.count(F.lit(1)).alias("_n")))
    total = counted.agg(F.sum("_n")).first()[0] or 0
    item = {c: F.when(quoted(c).isNotNull(), F.concat(F.lit(f"{c}="), quoted(c))) for c in columns}
    singles = counted.select("_n", F.explode(F.array(*item.values())).alias("item")).where("item is not null")
    singles = singles.groupBy("item").agg((F.sum("_n") / F.lit(total)).alias("share")).where(F.col("share") >= least)
    shares = dict(singles.collect())  # at most 1 / least for each column
    if not shares:
        return df.sparkSession.createDataFrame([], "items array<string>, cases long, share double, lift double")
    kept = counted.select("_n", *[F.when(v.isin(list(shares)), v).alias(f"_i{i}") for i, v in enumerate(item.values())])
    names = kept.columns[1:]
    subsets = kept.groupBy(*names).agg(F.sum("_n").alias("_n")).cube(*names).agg(F.sum("_n").alias("cases"), *[F.grouping(n).alias(f"_out{n}") for n in names])
    for n in names:  # a column that takes part must have a value
        subsets = subsets.where((F.col(f"_out{n}") == 1) | F.col(n).isNotNull())
    found = subsets.select(F.array_sort(F.array_compact(F.array(*names))).alias("items"), "cases", (F.col("cases") / F.lit(total)).alias("share"))
    alone = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    chance = F.aggregate("items", F.lit(1.0), lambda product, i: product * alone[i])
    return found.where((F.size("items") > 1) & (F.col("share") >= least)).withColumn("lift", F.col("share") / chance)
