"""One job per library operator, applied to the incident tables.

These run each operator on its own over the whole input tables, so it can be
checked and timed in isolation: the scans and sinks, each cleaning step, the
filters and casts, the grouped summaries and each kind of quality rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions import numbers
from lakegate.operators import cleaning, quality, summaries
from lakegate.plans import gold
from lakegate.plans import incidents as inc
from lakegate.session import fresh_dir
from lakegate.sources.tables import read_table, write_table


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table read from Parquet."""
    return read_table(spark, inc.table_path(tables_dir, inc.REPORTS))


def sink_parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze written twice to the same path with overwrite and read back: the rerun adds no rows."""
    path = fresh_dir(spark, "overwrite")
    rows = inc.bronze(spark, tables_dir)
    write_table(rows, path)
    write_table(rows, path)
    return read_table(spark, path)


def sink_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per modality written as one data file in ranking order, read back."""
    path = fresh_dir(spark, "single_file")
    write_table(gold.cases_by_modality(inc.silver(spark, tables_dir)), path, single_file=True, order_by=gold.cases_order())
    return read_table(spark, path)


def clean_dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw bronze rows (NULL equals NULL)."""
    return cleaning.dedup_rows(inc.bronze(spark, tables_dir))


def clean_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze cell stripped of outer U+0020 spaces."""
    return cleaning.trim_strings(inc.bronze(spark, tables_dir))


def clean_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze cell equal to a missing-value token turned into NULL (no trimming first)."""
    return cleaning.nullify_tokens(inc.bronze(spark, tables_dir))


def clean_drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, token-nulled bronze rows without the rows left entirely NULL."""
    return cleaning.drop_empty_rows(cleaning.clean_cells(inc.bronze(spark, tables_dir)))


def clean_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with normalised column names (lower case, '_' for spaces)."""
    return cleaning.normalize_names(inc.bronze(spark, tables_dir))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with a modality."""
    return summaries.require_present(inc.silver(spark, tables_dir), "modalidad")


def cast_numeric_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver case number and age text with the age read as a number, exact and truncated."""
    s = inc.silver(spark, tables_dir)
    return s.select(
        "id_caso", "edad", numbers.as_number(F.col("edad")).alias("edad_number"), numbers.truncated(F.col("edad")).alias("edad_truncated")
    )


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose age is above 0 once truncated toward zero."""
    return summaries.require_positive(inc.silver(spark, tables_dir), "edad", truncate=True)


def agg_count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per sex (NULL is a group of its own)."""
    return summaries.count_by(inc.silver(spark, tables_dir), ["sexo"], "rows")


def agg_mean_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean numeric age per district over silver rows whose age is numeric."""
    return summaries.mean_by(inc.silver(spark, tables_dir), ["codigo_comuna"], "edad", "edad_media")


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per district, largest first, ties by district."""
    counts = summaries.count_by(inc.silver(spark, tables_dir), ["codigo_comuna"], "rows")
    return summaries.sort_desc(counts, "rows", ties=["codigo_comuna"])


def _rules_of(spark: SparkSession, tables_dir: str, *kinds: str) -> DataFrame:
    suite = inc.suite(spark, tables_dir)
    picked = quality.Suite(suite.name, tuple(r for r in suite.rules if r.kind in kinds))
    return quality.validate(inc.bronze(spark, tables_dir), picked)


def dq_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze suite's row-count rules."""
    return _rules_of(spark, tables_dir, "row_count")


def dq_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze suite's required-column rules."""
    return _rules_of(spark, tables_dir, "columns")


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze suite's not-null rules."""
    return _rules_of(spark, tables_dir, "not_null")


def dq_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze suite's numeric range rules."""
    return _rules_of(spark, tables_dir, "between")


def dq_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze suite's allowed-value rules."""
    return _rules_of(spark, tables_dir, "in_set")


def dq_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze suite's pattern rules."""
    return _rules_of(spark, tables_dir, "regex")


def dq_mostly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze suite's column rules that tolerate a share of bad cells (mostly below 1)."""
    suite = inc.suite(spark, tables_dir)
    picked = quality.Suite(suite.name, tuple(r for r in suite.rules if r.is_row_level and r.threshold < 1))
    return quality.validate(inc.bronze(spark, tables_dir), picked)


def dq_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's verdict for every landed file: passing and failing batches side by side."""
    rows = inc.reports(spark, tables_dir)
    report = quality.validate_by(rows, [inc.FILE_COLUMN], inc.suite(spark, tables_dir), inc.bronze_columns(rows))
    return quality.verdict_by(report, [inc.FILE_COLUMN])
