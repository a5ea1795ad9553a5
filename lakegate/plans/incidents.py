"""The incident-report preset: table names, suites and the shared silver plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.numbers import as_number, is_positive_whole
from lakegate.functions.text import NULL_TOKENS
from lakegate.operators import cleaning
from lakegate.operators.quality import Suite, suite_from_table
from lakegate.sources.tables import read_table

REPORTS = "extortion_reports"
FILES = "report_files"
RULES = "quality_rules"
FILE_COLUMN = "archivo"
BRONZE_SUITE = "bronze_incidents"
SILVER_SUITE = "silver_incidents"

# Gold table names, as the lake publishes them.
GOLD_CASES = "casos_modalidad"
GOLD_AGE = "edad_promedio_sexo"

# The gate is tolerant of junk in its range rules (only numbers can be out of
# range); the silver suite is evaluated the same way.
UNPARSEABLE_POLICY = "ignore"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bronze rows with the landed file name (``archivo``)."""
    return read_table(spark, table_path(tables_dir, REPORTS))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing manifest: one row per landed file."""
    return read_table(spark, table_path(tables_dir, FILES))


def rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, RULES))


def suite(spark: SparkSession, tables_dir: str, name: str = BRONZE_SUITE) -> Suite:
    return suite_from_table(rules_table(spark, tables_dir), name, UNPARSEABLE_POLICY)


def bronze_columns(df: DataFrame) -> list[str]:
    """The CSV columns of a bronze frame: everything but the file name."""
    return [c for c in df.columns if c != FILE_COLUMN]


def bronze_of(df: DataFrame) -> DataFrame:
    """Bronze as the CSV files hold it: the reports without the file name."""
    return df.select(*[cleaning.quoted(c) for c in bronze_columns(df)])


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_of(reports(spark, tables_dir))


def silver_of(bronze_df: DataFrame, dedup: str = "before") -> DataFrame:
    """The silver cleaning of a bronze frame (see :func:`lakegate.operators.cleaning.clean`)."""
    return cleaning.clean(bronze_df, NULL_TOKENS, dedup=dedup)


def silver(spark: SparkSession, tables_dir: str, dedup: str = "before") -> DataFrame:
    return silver_of(bronze(spark, tables_dir), dedup)


def stored_silver_of(bronze_df: DataFrame, dedup: str = "before") -> DataFrame:
    """The rows of ``silver_of`` for a frame that reads a stored table, moving only rows that may have a copy."""
    return cleaning.clean(bronze_df, NULL_TOKENS, dedup=dedup, distinct=cleaning.dedup_stored_rows)


def silver_or(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """A published silver table when given, else silver computed from the bronze reports, to read some columns of."""
    return silver_df if silver_df is not None else cleaning.clean_for_reading(bronze(spark, tables_dir), NULL_TOKENS)


def whole_silver_or(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Like ``silver_or``, to read or write all columns of."""
    return silver_df if silver_df is not None else stored_silver_of(bronze(spark, tables_dir))


def cleaned_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row cleaned cell by cell (no dedup, no row removal), with ``archivo``."""
    return cleaning.clean_rows(reports(spark, tables_dir), NULL_TOKENS, keep=(FILE_COLUMN,))


def with_landing(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's file id and landing time from the manifest.

    The manifest has one row per file; the optimizer broadcasts it while its
    size is under the broadcast threshold and shuffles otherwise.
    """
    return rows.join(files.select(FILE_COLUMN, "file_id", "landed_at"), FILE_COLUMN, "left")


def newest_landing_first() -> list[Column]:
    """Sort keys of rows from ``with_landing``: latest landing time, then larger file id, unlisted files last."""
    return [F.col("landed_at").isNull(), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - landed_at"), -F.col("file_id")]


def age_rows(silver_df: DataFrame) -> DataFrame:
    """Silver rows counted for the mean age: sex present, age numeric and above 0 once truncated.

    Adds ``_edad``, the exact age.  The filter is a single pattern test, so it
    stays cheap when the optimizer moves it below the deduplication.
    """
    return silver_df.where(F.col("sexo").isNotNull() & is_positive_whole(F.col("edad"))).withColumn(
        "_edad", as_number(F.col("edad"))
    )
