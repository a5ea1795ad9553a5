"""Audits of deliveries and of the cleaning: what came in, what changed, what was removed."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions import dates, numbers, text
from lakegate.operators import cleaning, geo, partners, profiling
from lakegate.operators.cleaning import quoted
from lakegate.plans import gold
from lakegate.plans import incidents as inc
from lakegate.session import cut_lineage, fresh_dir
from lakegate.sources.tables import read_table, write_table

NUMERIC_COLUMNS = ("cantidad", "edad", "latitud", "longitud")
DATE_COLUMNS = ("fecha_hecho", "fecha_ingestion")


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column and missing-value token, raw cells the cleaning turns into NULL."""
    rows = inc.bronze(spark, tables_dir)
    long = profiling.cells(rows, rows.columns).where(F.col("value").isNotNull())
    token = F.trim(F.col("value"))
    return (
        long.withColumn("token", token)
        .where(F.col("token").isin(*text.NULL_TOKENS))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def _copies(rows: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Distinct cleaned rows, per ``keep``: their raw rows (``_rows``), distinct raw rows (``_raw``), and whether they are ``_empty``.

    Raw rows that are equal once cleaned are dealt to the same task, so both groupings need one shuffle.
    """
    cells = [quoted(c) for c in cols]
    dealt = rows.withColumn("_part", F.xxhash64(*[text.clean_text(c) for c in cells])).repartition("_part")
    raw = dealt.groupBy("_part", *keep, *cells).agg(F.count(F.lit(1)).alias("_n"))
    cleaned = cleaning.clean_rows(raw, keep=("_part", *keep, "_n")).groupBy("_part", *keep, *cells)
    return cleaned.agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_raw")).withColumn("_empty", cleaning.all_null(cols))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: cells trimmed, cells nulled as tokens, NULLs in silver; '*' sums and rows removed.

    Only raw rows that may have a copy are moved.  Every deduplicated row gets 0/1
    flags per column in a projection, and a single aggregate sums them, so the
    aggregate itself only adds integer columns.
    """
    b = inc.bronze(spark, tables_dir)
    cols = b.columns
    empty = F.coalesce(*[text.nullify_token(F.trim(quoted(c))) for c in cols]).isNull()
    groups = cleaning.dedup_stored_rows(b).withColumn("_empty", empty)
    flags = []
    for i, c in enumerate(cols):
        v = quoted(c)
        cleaned = text.nullify_token(F.trim(v))
        flags += [
            (v.isNotNull() & (F.trim(v) != v)).cast("int").alias(f"t{i}"),
            (v.isNotNull() & cleaned.isNull()).cast("int").alias(f"n{i}"),
            (~F.col("_empty") & cleaned.isNull()).cast("int").alias(f"z{i}"),
        ]
    marked = groups.select((~F.col("_empty")).cast("int").alias("_kept"), *flags)
    sums = b.agg(F.count(F.lit(1)).alias("_bronze")).crossJoin(marked.agg(
        F.sum("_kept").alias("_silver"),
        *[F.sum(f"{k}{i}").alias(f"{k}{i}") for i in range(len(cols)) for k in "tnz"],
    ))

    def total(k: str) -> Column:
        return sum((F.coalesce(F.col(f"{k}{i}"), F.lit(0)) for i in range(1, len(cols))), F.coalesce(F.col(f"{k}0"), F.lit(0)))

    rows = [
        F.struct(
            F.lit(cleaning.normalized_name(c)).alias("column_name"),
            F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("long").alias("trimmed_cells"),
            F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("nullified_cells"),
            F.coalesce(F.col(f"z{i}"), F.lit(0)).cast("long").alias("null_cells"),
            F.lit(0).cast("long").alias("rows_removed"),
        )
        for i, c in enumerate(cols)
    ]
    rows.append(
        F.struct(
            F.lit("*").alias("column_name"),
            total("t").cast("long").alias("trimmed_cells"),
            total("n").cast("long").alias("nullified_cells"),
            total("z").cast("long").alias("null_cells"),
            (F.coalesce(F.col("_bronze"), F.lit(0)) - F.coalesce(F.col("_silver"), F.lit(0))).cast("long").alias("rows_removed"),
        )
    )
    return sums.select(F.inline(F.array(*rows)))


def dedup_order_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by each stage with duplicate removal before versus after cleaning.

    Rows are told apart by digests of their raw and their cleaned values, so only
    these are moved; one final aggregate reads all four counts.
    """
    b = inc.bronze(spark, tables_dir)
    cleaned = cleaning.clean_rows(b.withColumn("_raw", cleaning.fingerprint(b.columns)), keep=("_raw",))
    digests = cleaned.select(cleaning.fingerprint(b.columns).alias("_clean"), "_raw", cleaning.all_null(b.columns).alias("_empty"))
    raw = digests.repartition("_clean").groupBy("_clean", "_empty", "_raw").agg(F.count(F.lit(1)).alias("_n"))
    return raw.groupBy("_clean", "_empty").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_raw")).agg(
        F.sum("_rows").cast("long").alias("bronze_rows"),
        F.sum("_raw").cast("long").alias("distinct_raw"),
        F.coalesce(F.sum(F.when(~F.col("_empty"), F.col("_raw"))), F.lit(0)).cast("long").alias("silver_rows"),
        F.count_if(~F.col("_empty")).cast("long").alias("silver_rows_dedup_after"),
    )


def column_profile(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Filled cells, distinct values and text lengths of every silver column."""
    return profiling.column_profile(inc.whole_silver_or(spark, tables_dir, silver_df))


def value_frequency_top10(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """The ten most frequent values of each silver column except the free text."""
    s = inc.whole_silver_or(spark, tables_dir, silver_df)
    return profiling.value_frequencies(s, [c for c in s.columns if c != "descripcion"], 10)


def duplicate_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, exact copies, and copies that differ only in padding or tokens."""
    rows = inc.reports(spark, tables_dir)
    by_clean = _copies(rows, inc.bronze_columns(rows), keep=(inc.FILE_COLUMN,))
    return by_clean.groupBy(inc.FILE_COLUMN).agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_raw")).cast("long").alias("exact_copies"),
        (F.sum("_raw") - F.count(F.lit(1))).cast("long").alias("near_copies"),
    )


def numeric_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw text of the numeric columns reads as a number."""
    rows = inc.bronze(spark, tables_dir)
    present = [c for c in NUMERIC_COLUMNS if c in rows.columns]
    raw = profiling.cells(rows, present, value="raw").where(F.col("raw").isNotNull()).distinct()
    return raw.select(
        "column_name",
        "raw",
        numbers.is_numeric(F.col("raw")).alias("numeric"),
        numbers.as_number(F.col("raw")).alias("as_number"),
        numbers.truncated(F.col("raw")).alias("truncated"),
    )


def coordinate_classification(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Silver rows per coordinate class: valid, missing, unparseable, zero, swapped, out_of_range."""
    s = inc.silver_or(spark, tables_dir, silver_df).select("latitud", "longitud")
    return s.groupBy(geo.coordinate_class(F.col("latitud"), F.col("longitud")).alias("class")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and date column, cells of each written date shape."""
    rows = inc.reports(spark, tables_dir)
    long = profiling.cells(rows, list(DATE_COLUMNS), ids=[inc.FILE_COLUMN])
    return long.groupBy(inc.FILE_COLUMN, "column_name", dates.date_shape(F.trim(F.col("value"))).alias("shape")).agg(
        F.count(F.lit(1)).alias("cells")
    )


def encoding_mismatch_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest file: rows and cells showing mis-decoded text, beside the declared encoding."""
    rows = inc.reports(spark, tables_dir)
    cols = inc.bronze_columns(rows)
    hits = [F.coalesce(text.has_mojibake(quoted(c)).cast("int"), F.lit(0)) for c in cols]
    per_row = rows.select(inc.FILE_COLUMN, sum(hits[1:], hits[0]).alias("_cells"))
    per_file = per_row.groupBy(inc.FILE_COLUMN).agg(
        F.count_if(F.col("_cells") > 0).alias("affected_rows"), F.sum("_cells").alias("affected_cells")
    )
    files = inc.manifest(spark, tables_dir).select("file_id", inc.FILE_COLUMN, "encoding")
    out = files.join(per_file, inc.FILE_COLUMN, "left")
    return out.select(
        "file_id",
        inc.FILE_COLUMN,
        "encoding",
        F.coalesce("affected_rows", F.lit(0)).cast("long").alias("affected_rows"),
        F.coalesce("affected_cells", F.lit(0)).cast("long").alias("affected_cells"),
        (F.coalesce("affected_rows", F.lit(0)) > 0).alias("suspect"),
    )


def landed_file_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest file: declared rows against rows actually present, and the status."""
    actual = inc.reports(spark, tables_dir).groupBy(inc.FILE_COLUMN).agg(F.count(F.lit(1)).alias("actual_rows"))
    files = inc.manifest(spark, tables_dir).select("file_id", inc.FILE_COLUMN, "declared_rows")
    out = files.join(actual, inc.FILE_COLUMN, "left").withColumn("actual_rows", F.coalesce("actual_rows", F.lit(0)).cast("long"))
    status = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") == F.col("actual_rows"), "match")
        .otherwise("mismatch")
    )
    return out.select(
        "file_id", inc.FILE_COLUMN, "declared_rows", "actual_rows", status.alias("status"),
        (F.col("actual_rows") - F.col("declared_rows")).alias("difference"),
    )


def file_arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's predecessor in landing order and the hours since it landed.

    The order is cut into day buckets so the window runs in parallel; the first
    file of each bucket takes its predecessor from a per-bucket summary (one row
    per landing day), which stitches the buckets together.
    """
    files = inc.manifest(spark, tables_dir).select("file_id", "landed_at").withColumn("_day", F.to_date("landed_at"))
    order = [F.col("landed_at"), F.col("file_id")]
    w = Window.partitionBy("_day").orderBy(*order)
    local = files.withColumn("_prev", F.lag(F.struct("landed_at", "file_id")).over(w))
    last = files.groupBy("_day").agg(F.max(F.struct("landed_at", "file_id")).alias("_last"))
    stitched = last.withColumn("_carry", F.lag("_last").over(Window.orderBy("_day"))).select("_day", "_carry")
    out = local.join(stitched, "_day", "left").withColumn("_p", F.coalesce("_prev", "_carry"))
    gap = F.timestamp_diff("MICROSECOND", F.col("_p.landed_at"), F.col("landed_at")) / 3.6e9
    return out.select("file_id", "landed_at", F.col("_p.file_id").alias("previous_file_id"), gap.cast("double").alias("gap_hours"))


def gold_consistency_check(spark: SparkSession, tables_dir: str, root: str | None = None, silver_df: DataFrame | None = None) -> DataFrame:
    """Publish silver and gold, read the written gold back and check it against that silver."""
    root = root or fresh_dir(spark, "consistency")
    write_table(inc.whole_silver_or(spark, tables_dir, silver_df), f"{root}/silver")
    silver_df = read_table(spark, f"{root}/silver")
    paths = {t: f"{root}/{t}" for t in (inc.GOLD_CASES, inc.GOLD_AGE)}
    gold.write_gold(spark, silver_df, paths)
    counted = inc.age_rows(silver_df)
    silver_with_modality = silver_df.agg(F.count("modalidad")).first()[0]
    gold_case_total = read_table(spark, paths[inc.GOLD_CASES]).agg(F.sum("total_casos")).first()[0] or 0
    silver_age_rows = counted.agg(F.count(F.lit(1))).first()[0]
    unknown_sexes = (
        read_table(spark, paths[inc.GOLD_AGE]).select("sexo")
        .join(counted.select("sexo").distinct(), "sexo", "left_anti")
        .count()
    )
    consistent = silver_with_modality == gold_case_total and unknown_sexes == 0
    row = (int(silver_with_modality), int(gold_case_total), int(silver_age_rows), bool(consistent))
    schema = "silver_with_modality bigint, gold_case_total bigint, silver_age_rows bigint, consistent boolean"
    return spark.createDataFrame([row], schema)


def mojibake_repair(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Silver with Latin-1 mis-decoded UTF-8 pairs ('Ã³') repaired in every text cell."""
    s = inc.whole_silver_or(spark, tables_dir, silver_df)
    return s.select(*[text.repair_mojibake(quoted(c)).alias(c) for c in s.columns])


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    """Accent- and case-folded text with runs of white space collapsed."""

    def one(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFD", v)
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return " ".join(stripped.lower().split())

    return values.map(one)


def category_canonical_counts(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Cases per modality after folding mojibake, accents, case and spacing.

    Rows are first counted per distinct modality text (a partial aggregate), so
    the folding, a small Python helper, runs once per distinct spelling, not once
    per row.
    """
    s = inc.silver_or(spark, tables_dir, silver_df)
    spellings = s.where(F.col("modalidad").isNotNull()).groupBy("modalidad").agg(F.count(F.lit(1)).alias("_n"))
    folded = spellings.withColumn("canonical", _fold(text.repair_mojibake(F.col("modalidad"))))
    return folded.where(F.col("canonical") != "").groupBy("canonical").agg(
        F.sum("_n").cast("long").alias("cases"), F.count(F.lit(1)).cast("long").alias("variants")
    )


def column_name_report(spark: SparkSession, names: list[str]) -> DataFrame:
    """Header names with their normalised form and whether another name normalises the same."""
    clashes = cleaning.name_collisions(names)
    rows = [
        (i + 1, n, cleaning.normalized_name(n), cleaning.normalized_name(n) in clashes) for i, n in enumerate(names)
    ]
    return spark.createDataFrame(rows, "position int, original string, normalized string, collision boolean")


def resent_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every re-sent file, how its cases differ from the file it re-sends.

    Both files' rows are cleaned per row and reduced to one content per case
    number (the smallest distinct cleaned row without the load date, which
    always differs between deliveries; a combinable aggregate), then the
    two sides are lined up by case number with one grouping, never a join of
    row pairs.  A case is added (only in the re-send), removed (only in the
    original), changed or unchanged.
    """
    files = inc.manifest(spark, tables_dir)
    pairs = files.where(F.col("replaces_file_id").isNotNull()).select(
        F.col(inc.FILE_COLUMN).alias("_resend"), F.col("replaces_file_id").alias("_orig_id")
    ).join(files.select(F.col("file_id").alias("_orig_id"), F.col(inc.FILE_COLUMN).alias("_orig")), "_orig_id")
    paired = pairs.select(F.explode(F.array("_resend", "_orig")).alias(inc.FILE_COLUMN)).distinct()
    rows = inc.cleaned_reports(spark, tables_dir).where(F.col("id_caso").isNotNull()).join(paired, inc.FILE_COLUMN, "left_semi")
    cols = [c for c in inc.bronze_columns(rows) if c not in ("id_caso", "fecha_ingestion")]
    content = rows.groupBy(inc.FILE_COLUMN, "id_caso").agg(F.min(F.struct(*[quoted(c) for c in cols])).alias("_c"))
    resend_side = content.join(pairs, content[inc.FILE_COLUMN] == pairs["_resend"]).select(
        "_resend", "_orig", "id_caso", F.col("_c").alias("_new"), F.lit(None).alias("_old")
    )
    orig_side = content.join(pairs, content[inc.FILE_COLUMN] == pairs["_orig"]).select(
        "_resend", "_orig", "id_caso", F.lit(None).alias("_new"), F.col("_c").alias("_old")
    )
    typ = content.schema["_c"].dataType
    sides = resend_side.withColumn("_old", F.col("_old").cast(typ)).unionByName(orig_side.withColumn("_new", F.col("_new").cast(typ)))
    per_case = sides.groupBy("_resend", "_orig", "id_caso").agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    status = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(F.col("_new").eqNullSafe(F.col("_old")), "unchanged")
        .otherwise("changed")
    )
    per_case = per_case.withColumn("_status", status)
    out = per_case.groupBy("_resend", "_orig").agg(
        F.count("_old").alias("original_cases"),
        F.count("_new").alias("resent_cases"),
        F.count_if(F.col("_status") == "added").alias("added"),
        F.count_if(F.col("_status") == "removed").alias("removed"),
        F.count_if(F.col("_status") == "changed").alias("changed"),
        F.count_if(F.col("_status") == "unchanged").alias("unchanged"),
    )
    return pairs.select("_resend", "_orig").join(out, ["_resend", "_orig"], "left").select(
        F.col("_resend").alias(inc.FILE_COLUMN),
        F.col("_orig").alias("replaces_archivo"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("original_cases", "resent_cases", "added", "removed", "changed", "unchanged")],
    )


def resent_file_column_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every re-sent file and column, how many of its cases the column changed for.

    A column changed for a case when the two files hold different sets of values
    for it, NULL counting as a value.  Digests of the rows tell first which cases
    differ at all.  Only the rows of these are dealt out by case, split into cells and
    grouped by (case, column, value); no set is gathered.
    """
    files = inc.manifest(spark, tables_dir)
    original = files.select(F.col("file_id").alias("replaces_file_id"), F.col(inc.FILE_COLUMN).alias("_orig"))
    pairs = files.select("file_id", inc.FILE_COLUMN, "replaces_file_id").join(original, "replaces_file_id").drop("replaces_file_id").distinct()
    sides = pairs.select("file_id", inc.FILE_COLUMN, F.lit(True).alias("_new")).unionByName(
        pairs.select("file_id", F.col("_orig").alias(inc.FILE_COLUMN), F.lit(False).alias("_new"))
    )
    rows = inc.cleaned_reports(spark, tables_dir).where(F.col("id_caso").isNotNull()).join(sides, inc.FILE_COLUMN)
    cols = [c for c in inc.bronze_columns(inc.reports(spark, tables_dir)) if c not in ("id_caso", "fecha_ingestion")]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).alias("value")) for c in cols])).alias("_cell")
    case = F.xxhash64("file_id", "id_caso")
    contents = rows.select(case.alias("_case"), "_new", cleaning.fingerprint(cols).alias("_content")).repartition("_case")
    contents = contents.groupBy("_case", "_content").agg(F.bool_or("_new").alias("_in_new"), F.bool_or(~F.col("_new")).alias("_in_old"))
    differ = F.bool_or("_in_new") & F.bool_or("_in_old") & F.bool_or(F.col("_in_new") != F.col("_in_old"))
    changed = contents.groupBy("_case").agg(differ.alias("_differ")).where("_differ").select("_case")
    rows, _ = partners.split(rows.select("file_id", "id_caso", "_new", *[quoted(c) for c in cols]), case, partners.bits_of(changed))
    dealt = rows.repartition("file_id", "id_caso")
    values = dealt.select("file_id", "id_caso", "_new", cells).groupBy("file_id", "id_caso", "_cell.column_name", "_cell.value")
    case_columns = (
        values.agg(F.bool_or("_new").alias("_in_new"), F.bool_or(~F.col("_new")).alias("_in_old"))
        .groupBy("file_id", "id_caso", "column_name")
        .agg(F.bool_or("_in_new").alias("_new"), F.bool_or("_in_old").alias("_old"), F.bool_or(F.col("_in_new") != F.col("_in_old")).alias("_changed"))
        .where("_new and _old and _changed")
    )
    # At most one name per column; the NULL name counts the case itself.
    cases = case_columns.groupBy("file_id", "id_caso").agg(F.collect_list("column_name").alias("_names"))
    counts = cases.select("file_id", F.explode(F.concat("_names", F.array(F.lit(None).cast("string")))).alias("column_name"))
    counts = counts.groupBy("file_id", "column_name").agg(F.count(F.lit(1)).alias("_n"))
    per_file = counts.where("column_name is null").select("file_id", F.col("_n").alias("changed_cases"))
    every = pairs.select("file_id", inc.FILE_COLUMN, F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return every.join(counts, ["file_id", "column_name"], "left").join(per_file, "file_id", "left").select(
        "file_id",
        inc.FILE_COLUMN,
        "column_name",
        F.coalesce("_n", F.lit(0)).cast("long").alias("changes"),
        F.coalesce("changed_cases", F.lit(0)).cast("long").alias("changed_cases"),
    )


def barrio_code_name_conflicts(spark: SparkSession, tables_dir: str, silver_df: DataFrame | None = None) -> DataFrame:
    """Neighbourhood codes written with more than one name in silver.

    Per code: distinct names, rows, the most used name (ties by name) and its
    share of the code's rows.  Counts per (code, name) are reduced before the
    shuffle, so a code holding a large part of the data is one row per task.
    """
    s = inc.silver_or(spark, tables_dir, silver_df).where(F.col("codigo_barrio").isNotNull() & F.col("barrio").isNotNull())
    per_name = s.groupBy("codigo_barrio", "barrio").agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_name.groupBy("codigo_barrio").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum("_n").cast("long").alias("rows"),
        F.min_by("barrio", F.struct(-F.col("_n"), F.col("barrio"))).alias("main_name"),
        F.max("_n").alias("_top"),
    )
    return per_code.where(F.col("names") > 1).select(
        "codigo_barrio", F.col("names").cast("long"), "rows", "main_name", (F.col("_top") / F.col("rows")).alias("main_share")
    )


CATEGORY_COLUMNS = ("conducta", "modalidad", "arma_medio", "sexo", "estado_civil", "lugar")


def category_shift(counts: DataFrame, files: DataFrame) -> DataFrame:
    """How far each file's mix of values lies from that of all earlier files, from counts per (archivo, column_name, value).

    ``distance`` is half the sum of the absolute differences of all shares: 0 for an
    equal mix, 1 for no common value, null for the first file.  Values that only
    earlier files hold add their whole earlier share, which is 1 less the earlier
    shares of the file's own values; so no file is compared value by value with the
    past.  A null value counts like any other.
    """
    landed = F.struct("landed_at", "file_id")
    counts = counts.join(files.select(inc.FILE_COLUMN, landed.alias("_at")), inc.FILE_COLUMN)
    totals = cut_lineage(counts.groupBy("column_name", inc.FILE_COLUMN, "_at").agg(F.sum("n").alias("_rows")))
    past = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)  # one row per file and column
    totals = totals.withColumn("_before", F.sum("_rows").over(past.partitionBy("column_name"))).drop("_at")
    earlier = F.coalesce(F.sum("n").over(past.partitionBy("column_name", "value")), F.lit(0))
    rows = counts.withColumn("_earlier", earlier).join(totals, ["column_name", inc.FILE_COLUMN])
    here, then = F.col("n") / F.col("_rows"), F.col("_earlier") / F.col("_before")
    return rows.groupBy(inc.FILE_COLUMN, "column_name").agg(
        ((F.sum(F.abs(here - then) - then) + 1) / 2).alias("distance"), F.count_if(F.col("_earlier") == 0).alias("new_values")
    )


def file_category_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose mix of categories departs from all earlier files, column by column."""
    rows = inc.cleaned_reports(spark, tables_dir).groupBy(inc.FILE_COLUMN, *CATEGORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS]))
    counts = rows.select(inc.FILE_COLUMN, "n", cells).groupBy(inc.FILE_COLUMN, "column_name", "value").agg(F.sum("n").alias("n"))
    return category_shift(counts, inc.manifest(spark, tables_dir))
