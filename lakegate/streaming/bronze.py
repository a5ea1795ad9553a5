"""Streaming bronze: clean landed files into silver and keep summaries current.

Every job reads a landing folder as a file stream, by default one landed file per
micro-batch, or all files that have landed since the last one, which catches up with
a backlog in few batches.  It keeps its progress in a checkpoint folder, so a
restarted query resumes after the last committed batch and never loses or repeats a
file.  What a job remembers is a table.  Counts and reports are written under
``batch=<id>`` with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it; rows that are emitted once (silver, first reports)
are added only while their key is not there yet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from lakegate.functions import dates
from lakegate.functions.text import NULL_TOKENS, clean_text
from lakegate.operators import cleaning, quality, versions
from lakegate.operators.cleaning import quoted
from lakegate.plans import incidents as inc
from lakegate.sources.tables import read_table

BATCH = "batch"
WATERMARK_DAYS = 90
DIGEST, PLACE = "_digest", "_place"
UNLISTED = 1 << 40  # place of files that the manifest lacks: after all others


def landed_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    fmt: str = "parquet",
    files_per_batch: int | None = 1,
    **options: object,
) -> DataFrame:
    """A stream of the rows of files landing under ``landing`` (a folder or glob).

    A micro-batch takes ``files_per_batch`` files, or with None all that have landed.
    Rows get ``archivo``, the landed file's name, when the files do not carry it.
    For CSV landings pass the reader options (``header``, ``sep``, ``encoding``...).
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(landing)
    if inc.FILE_COLUMN not in df.columns:
        df = df.withColumn(inc.FILE_COLUMN, F.col("_metadata.file_name"))
    return df


class Chain(tuple):
    """Streams of which each reads what the one before it wrote; handled like a single query."""

    def processAllAvailable(self) -> None:
        for query in self:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self:
            query.stop()


def _start_once_per_key(
    stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], key: str, columns: Sequence[str], sink: str, checkpoint: str
) -> Chain:
    """Append the rows that ``reduce`` makes of each micro-batch to a Parquet sink, every ``key`` once for ever.

    ``reduce`` gives one row per key.  A first stream appends those whose key is new
    under ``<sink>_new``, which is also its memory: a batch replayed after a stop finds
    the keys that it had already written there and adds only the others.  A second
    stream copies ``columns`` of these rows into the sink; where ``key`` is one of them,
    the sink itself is the memory and nothing is copied.  Only the column of keys is
    read again for each batch, so the memory may grow far beyond what tasks can hold.
    """
    new, spark = sink if key in columns else f"{sink.rstrip('/')}_new", stream.sparkSession

    def publish(batch: DataFrame, _: int) -> None:
        rows = reduce(batch)
        try:
            rows = rows.join(read_table(batch.sparkSession, new).select(key), key, "left_anti")
        except AnalysisException:  # nothing written yet
            pass
        rows.write.mode("append").parquet(new)

    first = stream.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/new").start()
    if key in columns:
        return Chain((first,))
    copied = spark.readStream.schema(cleaning.text_schema(columns)).parquet(f"{new}/*.parquet")
    second = copied.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/sink").start(sink)
    return Chain((first, second))


def start_silver(stream: DataFrame, columns: Sequence[str], sink: str, checkpoint: str) -> Chain:
    """Append cleaned rows to a Parquet silver sink (exactly once).

    A raw row equal to an earlier one is dropped, however long ago that one came.
    """

    def clean(batch: DataFrame) -> DataFrame:
        raw = batch.select(*[quoted(c) for c in columns], cleaning.fingerprint(columns).alias(DIGEST))
        rows = cleaning.drop_empty_rows(cleaning.clean_cells(raw, NULL_TOKENS, columns), columns)
        return cleaning.normalize_names(rows).repartition(DIGEST).dropDuplicates()

    return _start_once_per_key(stream, clean, DIGEST, [cleaning.normalized_name(c) for c in columns], sink, checkpoint)


def start_cases_by_modality(stream: DataFrame, files: DataFrame, columns: Sequence[str], sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the cases-per-modality table current: a new version of the (small) table after every landed file.

    Files of one micro-batch follow each other in the order of the landing manifest
    ``files``, and a row counts for the first file that holds it.  The digests of
    counted rows stay under ``<sink>_rows``.  Read the table with ``newest_counts``.
    """
    counted = f"{sink.rstrip('/')}_rows"
    order = Window.orderBy("landed_at", "file_id")  # one row per landed file
    places = files.select(inc.FILE_COLUMN, F.row_number().over(order).cast("long").alias(PLACE))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        placed = batch.join(places, inc.FILE_COLUMN, "left").withColumn(PLACE, F.coalesce(PLACE, F.lit(UNLISTED)))
        rows = placed.select(PLACE, clean_text(F.col("modalidad")).alias("modalidad"), cleaning.fingerprint(columns).alias(DIGEST))
        rows = rows.where("modalidad is not null").groupBy(DIGEST, "modalidad").agg(F.min(PLACE).alias(PLACE))
        seen = read_batches(spark, counted, before=batch_id)
        if seen is not None:
            rows = rows.join(seen.select(DIGEST), DIGEST, "left_anti")
        rows.write.mode("overwrite").parquet(_batch_path(counted, batch_id))

        changes = read_table(spark, _batch_path(counted, batch_id)).groupBy(PLACE, "modalidad").agg(F.count(F.lit(1)).alias("n"))
        before = newest_counts(spark, sink, before=batch_id)
        if before is not None:
            changes = changes.unionByName(before.select(F.lit(0).cast("long").alias(PLACE), "modalidad", F.col("total_casos").alias("n")))
        every = changes.select("modalidad").distinct().crossJoin(placed.select(PLACE).distinct())
        so_far = Window.partitionBy("modalidad").orderBy(PLACE)
        totals = every.withColumn("n", F.lit(0).cast("long")).unionByName(changes).groupBy(PLACE, "modalidad").agg(F.sum("n").alias("n"))
        totals = totals.select(PLACE, "modalidad", F.sum("n").over(so_far).alias("total_casos")).where((F.col(PLACE) > 0) & (F.col("total_casos") > 0))
        totals.coalesce(1).write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).start()


def _batch_path(sink: str, batch_id: int) -> str:
    return f"{sink}/{BATCH}={batch_id}"


def read_batches(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """Outputs of all batches written under ``sink`` (optionally only batches before ``before``)."""
    try:
        df = read_table(spark, sink)
    except AnalysisException:
        return None
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def newest_counts(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """The cases-per-modality table under ``sink`` after the newest file (of the batches before ``before``)."""
    versions_so_far = read_batches(spark, sink, before)
    if versions_so_far is None:
        return None
    newest = versions_so_far.agg(F.max(F.struct(BATCH, PLACE)).alias("v")).select("v.*").first()
    return versions_so_far.where((F.col(BATCH) == newest[0]) & (F.col(PLACE) == newest[1])).select("modalidad", "total_casos")


def start_quality_per_file(
    stream: DataFrame, suite: quality.Suite, columns: Sequence[str], sink: str, checkpoint: str
) -> StreamingQuery:
    """Evaluate the suite on every landed file as it arrives; one report row per (file, rule).

    Columns that no rule reads are left out before the micro-batches are made, because a
    batch decodes every column of its stream.
    """
    read = stream.select(inc.FILE_COLUMN, *[quoted(c) for c in quality.checked_columns(suite, columns)])

    def evaluate(batch: DataFrame, batch_id: int) -> None:
        report = quality.validate_by(batch, [inc.FILE_COLUMN], suite, list(columns))
        out = report.select(inc.FILE_COLUMN, "rule_id", "evaluated", "unexpected", "unparseable", "success")
        out.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return read.writeStream.foreachBatch(evaluate).option("checkpointLocation", checkpoint).start()


def start_first_report_per_case(stream: DataFrame, files: DataFrame, columns: Sequence[str], sink: str, checkpoint: str) -> Chain:
    """Emit every case number once, with its first report; seen keys never expire.

    The landed files of a micro-batch are cleaned per row and reduced to one row per
    case number: the smallest cleaned row of the file that comes first in the landing
    manifest ``files``, NULL lowest.
    """
    data = [c for c in columns if c != "id_caso"]

    def reduce(batch: DataFrame) -> DataFrame:
        rows = cleaning.clean_rows(batch.select(*[quoted(c) for c in columns], inc.FILE_COLUMN), NULL_TOKENS, keep=(inc.FILE_COLUMN,))
        rows = inc.with_landing(rows.where(F.col("id_caso").isNotNull()), files)
        first = versions.first_by_key(rows, "id_caso", [F.col("landed_at"), F.col("file_id")], data, [inc.FILE_COLUMN])
        return first.select(*columns, inc.FILE_COLUMN)

    return _start_once_per_key(stream, reduce, "id_caso", [*columns, inc.FILE_COLUMN], sink, checkpoint)


def start_cases_by_month_watermark(
    stream: DataFrame, sink: str, checkpoint: str, delay_days: int = WATERMARK_DAYS, files: DataFrame | None = None
) -> StreamingQuery:
    """Count rows per incident month, dropping rows older than the watermark of the file before.

    After every file the watermark is the latest event time seen so far minus
    ``delay_days``; a row is late when its event time is before the watermark
    left by the previous file.  Files of one micro-batch follow each other in the order
    of the landing manifest ``files``, or by name without one.  Each batch writes its
    month counts and its latest event time; the watermark is re-derived from earlier
    batches' output, so a restart continues exactly where it stopped.
    """
    fh = F.trim(F.col("fecha_hecho"))
    event = F.coalesce(dates.iso_datetime(fh), dates.iso_date(fh).cast("timestamp_ntz"))

    def count(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(batch.sparkSession, sink, before=batch_id)
        latest = earlier.agg(F.max("_max_event")).first()[0] if earlier is not None else None
        so_far = F.lit(latest.isoformat(sep=" ") if latest is not None else None).cast("timestamp_ntz")
        rows = batch.select(inc.FILE_COLUMN, event.alias("_t")).where(F.col("_t").isNotNull())
        landed = rows.groupBy(inc.FILE_COLUMN).agg(F.max("_t").alias("_latest"))
        order = [F.col(inc.FILE_COLUMN)]
        if files is not None:
            landed = inc.with_landing(landed, files)
            order = [F.col("landed_at"), F.col("file_id"), *order]
        # One row per file of the batch.
        before = F.max("_latest").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
        mark = F.greatest(before, so_far) - F.expr(f"INTERVAL {delay_days} DAYS")
        marks = landed.select(inc.FILE_COLUMN, mark.alias("_mark"))
        late = F.coalesce(F.col("_t") < F.col("_mark"), F.lit(False))
        out = rows.join(F.broadcast(marks), inc.FILE_COLUMN).groupBy(dates.month_label(F.col("_t")).alias("month")).agg(
            F.count_if(~late).alias("accepted"), F.count_if(late).alias("dropped_late"), F.max("_t").alias("_max_event")
        )
        out.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    return stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).start()


def month_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Accepted and late rows per month over all batches of a month-count sink."""
    return read_table(spark, sink).groupBy("month").agg(
        F.sum("accepted").cast("long").alias("accepted"), F.sum("dropped_late").cast("long").alias("dropped_late")
    )
