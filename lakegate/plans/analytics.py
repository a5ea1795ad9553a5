"""Analytical summaries of silver: calendar, district, neighbourhood and age views.

Every job reads silver (the bronze_to_silver plan, or a published silver table
passed as ``silver_df``), filters and projects first
so Parquet scans read only the needed columns, aggregates with partial
aggregation before any shuffle, and applies windows only to aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.functions import dates
from lakegate.operators import geo, patterns, series
from lakegate.operators.summaries import count_by, require_present, share_of_total
from lakegate.plans import incidents as inc
from lakegate.plans import lineage
from lakegate.session import cut_lineage

LATE_DAYS = 60
SPIKE_WEEKS = 12
SPIKE_SIGMAS = 3.0
QUANTILE_ACCURACY = 10000


def _silver(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """The given silver table, or silver computed from the bronze reports in ``tables_dir``."""
    return silver_df if silver_df is not None else inc.silver(spark, tables_dir)


def _with_month(df: DataFrame) -> DataFrame:
    d = dates.incident_date(F.col("fecha_hecho"))
    return df.withColumn("_date", d).withColumn("month", dates.month_label(d)).withColumn(
        "_month_index", dates.month_index(d)
    )


def cases_by_month(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Silver rows per calendar month of a valid leading incident date."""
    rows = _with_month(_silver(spark, tables_dir, silver_df)).where(F.col("month").isNotNull())
    return count_by(rows, ["month"], "cases")


def cases_by_comuna_month(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Silver rows per district code and incident month."""
    rows = _with_month(require_present(_silver(spark, tables_dir, silver_df), "codigo_comuna")).where(F.col("month").isNotNull())
    return count_by(rows, ["codigo_comuna", "month"], "cases")


def cases_by_barrio_share(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Rows per neighbourhood code with its share of all rows that have a code."""
    counts = count_by(require_present(_silver(spark, tables_dir, silver_df), "codigo_barrio"), ["codigo_barrio"], "cases")
    return share_of_total(cut_lineage(counts), "cases")


def top_barrios_per_comuna(spark: SparkSession, tables_dir: str, k: int = 5, silver_df: DataFrame | None = None) -> DataFrame:
    """The ``k`` neighbourhood codes with most cases inside each district."""
    counts = count_by(
        require_present(_silver(spark, tables_dir, silver_df), "codigo_comuna", "codigo_barrio"),
        ["codigo_comuna", "codigo_barrio"],
        "cases",
    )
    top = series.top_k_per_group(counts, ["codigo_comuna"], [F.desc("cases"), F.asc("codigo_barrio")], k)
    return top.select("codigo_comuna", F.col("rank").cast("int"), "codigo_barrio", "cases")


def cases_rollup_modality_sex(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Cases by modality and sex with modality subtotals and a grand total (a rollup)."""
    rows = require_present(_silver(spark, tables_dir, silver_df), "modalidad")
    agg = rows.rollup("modalidad", "sexo").agg(F.count(F.lit(1)).alias("cases"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "modalidad").otherwise("total")
    return agg.select(level.alias("level"), "modalidad", "sexo", "cases")


def mean_age_by_modality_sex(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Mean positive age and counted rows per modality and sex."""
    rows = inc.age_rows(require_present(_silver(spark, tables_dir, silver_df), "modalidad"))
    return rows.groupBy("modalidad", "sexo").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("_edad").alias("edad_promedio")
    )


def _lags(df: DataFrame) -> DataFrame:
    incident = dates.incident_date(F.col("fecha_hecho"))
    ingested = dates.ingestion_date(F.col("fecha_ingestion"))
    return df.withColumn("_lag", F.datediff(ingested, incident)).where(F.col("_lag").isNotNull())


def reporting_lag_by_modality(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Days from incident to ingestion per modality: rows, mean lag, share later than 60 days."""
    rows = _lags(require_present(_silver(spark, tables_dir, silver_df), "modalidad"))
    return rows.groupBy("modalidad").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_lag").alias("mean_lag_days"),
        F.avg(F.when(F.col("_lag") > LATE_DAYS, 1.0).otherwise(0.0)).alias("late_share"),
    )


def late_reports_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: all rows, rows with an incident date, rows older than 60 days at landing."""
    rows = inc.with_landing(inc.reports(spark, tables_dir), inc.manifest(spark, tables_dir))
    incident = dates.incident_date(F.trim(F.col("fecha_hecho")))
    landed = F.to_date(F.col("landed_at"))
    return (
        rows.withColumn("_d", incident)
        .groupBy(inc.FILE_COLUMN)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("_d").alias("dated_rows"),
            F.count_if(F.datediff(landed, F.col("_d")) > LATE_DAYS).alias("late_rows"),
        )
    )


def monthly_change_by_modality(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Cases per modality and month with the previous calendar month's cases and the change."""
    rows = _with_month(require_present(_silver(spark, tables_dir, silver_df), "modalidad")).where(F.col("month").isNotNull())
    counts = rows.groupBy("modalidad", "month", "_month_index").agg(F.count(F.lit(1)).alias("cases"))
    out = series.previous_period(counts, ["modalidad"], "_month_index", "cases", "previous_cases")
    return out.select("modalidad", "month", "cases", "previous_cases", (F.col("cases") - F.col("previous_cases")).alias("change"))


def rolling_3_month_cases_by_comuna(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Cases per district and month with the sum over that month and the two before."""
    rows = _with_month(require_present(_silver(spark, tables_dir, silver_df), "codigo_comuna")).where(F.col("month").isNotNull())
    counts = rows.groupBy("codigo_comuna", "month", "_month_index").agg(F.count(F.lit(1)).alias("cases"))
    out = series.rolling_sum(counts, ["codigo_comuna"], "_month_index", "cases", "rolling_3", 3)
    return out.select("codigo_comuna", "month", "cases", "rolling_3")


def geo_grid_hotspots(spark: SparkSession, tables_dir: str, per_degree: int = 100, silver_df: DataFrame | None = None) -> DataFrame:
    """Located cases per grid cell of 1/``per_degree`` degree."""
    rows = geo.located(_silver(spark, tables_dir, silver_df).select("latitud", "longitud"))
    cells = rows.select(geo.grid_cell(F.col("_lat"), per_degree).alias("lat_cell"), geo.grid_cell(F.col("_lon"), per_degree).alias("lon_cell"))
    return count_by(cells, ["lat_cell", "lon_cell"], "cases")


def cases_by_hour_weekday(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Cases by weekday (1 = Monday) and hour of a valid incident date and time."""
    ts = dates.incident_timestamp(F.col("fecha_hecho"))
    rows = _silver(spark, tables_dir, silver_df).select(ts.alias("_ts")).where(F.col("_ts").isNotNull())
    cells = rows.select((F.weekday("_ts") + 1).cast("int").alias("weekday"), F.hour("_ts").cast("int").alias("hour"))
    return count_by(cells, ["weekday", "hour"], "cases")


def modality_share_by_comuna(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Share of each modality among a district's cases."""
    counts = count_by(
        require_present(_silver(spark, tables_dir, silver_df), "codigo_comuna", "modalidad"), ["codigo_comuna", "modalidad"], "cases"
    )
    total = F.sum("cases").over(Window.partitionBy("codigo_comuna"))
    return counts.withColumn("share", F.col("cases").cast("double") / total)


def median_age_by_sex_approx(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Exact counted rows and approximate median age per sex (rank error well under 1%)."""
    rows = inc.age_rows(_silver(spark, tables_dir, silver_df))
    return rows.groupBy("sexo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_edad", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_age"),
    )


def distinct_cases_by_month_approx(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Exact rows and estimated distinct case numbers (HyperLogLog++, ~1% error) per month."""
    rows = _with_month(require_present(_silver(spark, tables_dir, silver_df), "id_caso")).where(F.col("month").isNotNull())
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id_caso", 0.01).alias("distinct_cases")
    )


def reporting_lag_quantiles_approx(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Exact rows and approximate median and 90th percentile of reporting lag per modality."""
    rows = _lags(require_present(_silver(spark, tables_dir, silver_df), "modalidad"))
    q = F.percentile_approx("_lag", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("modalidad").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "modalidad", "rows", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days")
    )


def heavy_hitter_barrios_approx(spark: SparkSession, tables_dir: str, share: float = 0.02, silver_df: DataFrame | None = None) -> DataFrame:
    """Neighbourhood codes holding at least ``share`` of the rows with a code, in one pass.

    One aggregate counts the rows and keeps a frequent-items sketch of bounded
    size, whose estimates are off by far less than a quarter of ``share`` of the
    rows.  Codes whose estimate reaches three quarters of ``share`` are reported, so
    every code at ``share`` or more is there.
    """
    present = require_present(_silver(spark, tables_dir, silver_df), "codigo_barrio")
    top, tracked = int(2 / share), int(200 / share)
    found = present.agg(F.expr(f"approx_top_k(codigo_barrio, {top}, {tracked})").alias("items"), F.count(F.lit(1)).alias("rows"))
    items = found.select("rows", F.explode("items").alias("i"))
    return items.where(F.col("i.count") >= F.col("rows") * F.lit(0.75 * share)).select(
        F.col("i.item").alias("codigo_barrio"), F.col("i.count").alias("approx_cases")
    )


def weekly_spike_detection(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """District-weeks whose cases exceed the mean plus three standard deviations of the 12 weeks before.

    Weeks start on Monday; weeks without rows count 0.  The baseline is NULL
    when any of the 12 weeks precedes the first week of the whole input.
    """
    d = dates.incident_date(F.col("fecha_hecho"))
    rows = require_present(_silver(spark, tables_dir, silver_df), "codigo_comuna").withColumn("_d", d).where(F.col("_d").isNotNull())
    week = F.date_sub(F.col("_d"), F.weekday(F.col("_d")))
    counts = cut_lineage(
        rows.withColumn("week_start", week)
        .groupBy("codigo_comuna", "week_start")
        .agg(F.count(F.lit(1)).alias("cases"))
        .withColumn("_w", F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("long"))
    )
    first_week = counts.agg(F.min("_w")).first()[0]
    stats = series.trailing_stats(counts, ["codigo_comuna"], "_w", "cases", SPIKE_WEEKS)
    full = F.col("_w") - SPIKE_WEEKS >= F.lit(first_week if first_week is not None else 0)
    mean = F.when(full, F.col("_mean"))
    sd = F.when(full, F.col("_sd"))
    return stats.select(
        "codigo_comuna",
        "week_start",
        "cases",
        mean.alias("baseline_mean"),
        sd.alias("baseline_sd"),
        F.coalesce(mean.isNotNull() & (F.col("cases") > mean + F.lit(SPIKE_SIGMAS) * sd), F.lit(False)).alias("spike"),
    )


def cases_by_channel_month(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Silver rows per channel (arma_medio, exact text) and incident month.

    Shows how extortion moves between phone calls, text messages, social
    networks and in-person demands over time.
    """
    rows = _with_month(require_present(_silver(spark, tables_dir, silver_df), "arma_medio")).where(F.col("month").isNotNull())
    return count_by(rows, ["arma_medio", "month"], "cases")


PATTERN_COLUMNS = ("modalidad", "arma_medio", "lugar", "sexo", "estado_civil", "codigo_comuna")


def frequent_case_patterns(spark: SparkSession, tables_dir: str, least: float = 0.01, silver_df: DataFrame | None = None) -> DataFrame:
    """Combinations of case attributes that at least 1% of all cases share, and their lift over chance."""
    return patterns.frequent_patterns(_silver(spark, tables_dir, silver_df), PATTERN_COLUMNS, least)


def completed_months(counts: DataFrame, latest: int) -> DataFrame:
    """Cases per month once late reports are in, from counts per (month, delay) of reports up to month ``latest``.

    Months are numbers and delays count months.  For each delay, the months old
    enough to show it tell by what factor reports grow from there to the next delay;
    a month is multiplied by the factors of all delays that it has yet to live
    through, up to the age of the oldest month.  The table of months and delays is as
    long as the calendar squared, however many cases there are.
    """
    counts = cut_lineage(counts.groupBy("month", "delay").agg(F.sum("n").alias("n")))
    ages = counts.groupBy("month").agg(F.sum("n").alias("reported")).withColumn("age", F.lit(latest) - F.col("month"))
    grid = ages.select("month", "age", F.explode(F.sequence(F.lit(0), F.col("age"))).alias("delay")).join(counts, ["month", "delay"], "left")
    so_far = Window.partitionBy("month").orderBy("delay")
    grown = grid.withColumn("upto", F.sum(F.coalesce("n", F.lit(0))).over(so_far)).withColumn("then", F.lead("upto").over(so_far))
    factors = grown.where(F.col("then").isNotNull()).groupBy("delay").agg((F.sum("then") / F.nullif(F.sum("upto"), F.lit(0))).alias("f"))
    # One row per delay: the product of its factor and those of all later delays.
    later = Window.orderBy(F.desc("delay"))
    still = factors.select(F.col("delay").alias("age"), F.exp(F.sum(F.log(F.coalesce("f", F.lit(1.0)))).over(later)).alias("growth"))
    expected = F.greatest(F.col("reported") * F.coalesce("growth", F.lit(1.0)), F.col("reported").cast("double"))
    return ages.join(still, "age", "left").select("month", "reported", expected.alias("expected")).withColumn("completeness", F.col("reported") / F.col("expected"))


def incident_month_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and expected cases of every incident month, so that recent months don't look falsely quiet."""
    files = inc.manifest(spark, tables_dir)
    cases = _with_month(lineage.first_cases(*lineage.keyed_rows(spark, tables_dir)))
    delay = dates.month_index(F.col("landed_at")) - F.col("_month_index")
    counts = cases.select(F.col("_month_index").alias("month"), delay.alias("delay")).where("delay >= 0").groupBy("month", "delay").agg(F.count(F.lit(1)).alias("n"))
    latest = files.agg(F.max(dates.month_index(F.col("landed_at")))).first()[0]
    return completed_months(counts, latest or 0).withColumn("month", dates.month_name(F.col("month")))


CLUSTER_SCORE = 20.0


def space_time_case_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Around each grid cell, the place and period with most cases beyond what both usually have."""
    cases = _with_month(geo.located(lineage.silver_latest_by_case(spark, tables_dir))).where(F.col("_date").isNotNull())
    cells = {"lat_cell": geo.grid_cell(F.col("_lat")), "lon_cell": geo.grid_cell(F.col("_lon")), "month": F.col("_month_index")}
    counts = cases.groupBy(*[c.alias(n) for n, c in cells.items()]).agg(F.count(F.lit(1)).alias("n"))
    first, last = (dates.month_name(F.col(c)).alias(f"{c}_month") for c in ("first", "last"))
    found = geo.best_windows(counts)
    return found.select("lat_cell", "lon_cell", "width", first, last, "cases", "expected", "score", (F.col("score") >= CLUSTER_SCORE).alias("is_cluster"))
