"""Gold tables: cases per modality and mean age per sex, built from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.summaries import count_by, require_present, sort_desc
from lakegate.plans import incidents as inc
from lakegate.session import fresh_dir, shared_dir
from lakegate.sources.tables import read_table, write_table



def cases_order():
    """Ranking of the cases table: most cases first, ties by modality."""
    return (F.desc("total_casos"), F.asc("modalidad"))


def cases_by_modality(silver_df: DataFrame) -> DataFrame:
    """Rows per non-NULL modality (exact text), largest first, ties by modality.

    ``cantidad`` is not summed: every silver row is one case.
    """
    counts = count_by(require_present(silver_df, "modalidad"), ["modalidad"], "total_casos")
    return sort_desc(counts, "total_casos", ties=["modalidad"])


def mean_age_by_sex(silver_df: DataFrame) -> DataFrame:
    """Unrounded mean of the exact age per non-NULL sex over rows with a positive age.

    An age counts when it is numeric text whose value rounded toward zero is
    above 0, so '0.5' and '-1' are out and there is no upper bound.
    """
    return inc.age_rows(silver_df).groupBy("sexo").agg(F.avg("_edad").alias("edad_promedio"))


def write_gold(spark: SparkSession, silver_df: DataFrame, paths: dict[str, str]) -> list[tuple[str, int]]:
    """Write both gold tables from one silver snapshot, each as one ordered file.

    Both plans are analysed before the first write, so a missing column writes
    neither table.  Returns (table name, rows written) pairs.
    """
    plans = {inc.GOLD_CASES: (cases_by_modality(silver_df), cases_order()), inc.GOLD_AGE: (mean_age_by_sex(silver_df), ())}
    for df, _ in plans.values():
        df.schema  # resolves the plan now; raises before anything is written
    written = []
    for name, (df, order) in plans.items():
        write_table(df, paths[name], single_file=True, order_by=order)
        written.append((name, read_table(spark, paths[name]).count()))
    return written


def gold_path(spark: SparkSession, name: str) -> str:
    """The fixed place of a gold table under the shared folder."""
    return f"{shared_dir(spark)}/lakegate/gold/{name}"


def gold_cases_by_modality(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the cases-per-modality gold table, replacing the one of an earlier run, and return it as written."""
    path = path or gold_path(spark, inc.GOLD_CASES)
    write_table(cases_by_modality(inc.silver(spark, tables_dir)), path, single_file=True, order_by=cases_order())
    return read_table(spark, path)


def gold_mean_age_by_sex(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the mean-age-per-sex gold table, replacing the one of an earlier run, and return it as written."""
    path = path or gold_path(spark, inc.GOLD_AGE)
    write_table(mean_age_by_sex(inc.silver(spark, tables_dir)), path, single_file=True)
    return read_table(spark, path)


def export_gold_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per modality as exactly one data file whose stored order is the ranking.

    The aggregate runs in parallel; only the final, small result moves into one
    partition, is sorted there and written.  ``position`` is read back from the
    file itself: the row's index inside the single Parquet file, plus one.
    """
    path = fresh_dir(spark, "export_" + inc.GOLD_CASES)
    write_table(cases_by_modality(inc.silver(spark, tables_dir)), path, single_file=True, order_by=cases_order())
    stored = read_table(spark, path)
    return stored.select(
        (F.col("_metadata.row_index") + 1).cast("long").alias("position"), "modalidad", "total_casos"
    )


def cases_by_modality_order(counts: DataFrame) -> DataFrame:
    """Counts per modality in ranking order."""
    return counts.orderBy(*cases_order())
