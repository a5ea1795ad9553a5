"""Streams give the same tables whether files arrive one by one or several at once."""

from __future__ import annotations

import datetime

from lakegate.operators import quality
from lakegate.streaming import bronze as streams


def test_watermark_moves_file_by_file_within_a_batch(spark, scratch):
    # Made-up deliveries; by name they would follow each other the other way round.
    rows = [("b", "2024-01-10"), ("b", "2023-01-10"), ("a", "2023-01-11"), ("a", "2024-01-11"), ("a", "bad"), ("a", None)]
    landed = spark.createDataFrame(rows, "archivo string, fecha_hecho string")
    landed.repartition(3).write.parquet(f"{scratch}/landing/1")
    files = spark.createDataFrame(
        [(1, "b", datetime.datetime(2024, 2, 1)), (2, "a", datetime.datetime(2024, 2, 2))], "file_id long, archivo string, landed_at timestamp_ntz"
    )
    stream = streams.landed_stream(spark, f"{scratch}/landing/*/*.parquet", landed.schema, files_per_batch=None)
    query = streams.start_cases_by_month_watermark(stream, f"{scratch}/months", f"{scratch}/checkpoint", files=files)
    query.processAllAvailable()
    query.stop()
    assert len(query.recentProgress) and streams.read_batches(spark, f"{scratch}/months").select(streams.BATCH).distinct().count() == 1
    assert {tuple(r) for r in streams.month_counts(spark, f"{scratch}/months").collect()} == {("2023-01", 1, 1), ("2024-01", 2, 0)}


def land(spark, folder, rows):
    spark.createDataFrame(rows, "id_caso string, modalidad string, archivo string").write.mode("append").parquet(folder)


def manifest_of(spark, names):
    days = [(i, name, datetime.datetime(2024, 1, i + 1)) for i, name in enumerate(names)]
    return spark.createDataFrame(days, "file_id long, archivo string, landed_at timestamp_ntz")


def test_counts_have_a_version_for_every_file_of_a_batch(spark, scratch):
    # Made-up deliveries: "a" lands after "b", and repeats one of its rows.
    files, columns = manifest_of(spark, ["b", "a", "c"]), ["id_caso", "modalidad"]

    def catch_up():
        schema = spark.read.parquet(f"{scratch}/landing").schema
        stream = streams.landed_stream(spark, f"{scratch}/landing/*.parquet", schema, files_per_batch=None)
        query = streams.start_cases_by_modality(stream, files, columns, f"{scratch}/gold", f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()

    land(spark, f"{scratch}/landing", [("1", "x", "b"), ("1", "x", "a"), ("2", "x ", "a"), ("3", "NA", "a"), ("4", "y", "a")])
    catch_up()
    made = streams.read_batches(spark, f"{scratch}/gold")
    assert {tuple(r) for r in made.select(streams.PLACE, "modalidad", "total_casos").collect()} == {(1, "x", 1), (2, "x", 2), (2, "y", 1)}
    land(spark, f"{scratch}/landing", [("1", "x", "c"), ("5", "y", "c")])
    catch_up()
    assert {tuple(r) for r in streams.newest_counts(spark, f"{scratch}/gold").collect()} == {("x", 2), ("y", 2)}


def test_silver_rows_come_once_even_if_a_batch_is_replayed(spark, scratch):
    # Made-up reports; a new checkpoint makes the stream take all files again.
    land(spark, f"{scratch}/landing", [("1", "x", "b"), ("1", "x", "a"), ("1", "x ", "a"), ("NA", None, "a")])
    schema = spark.read.parquet(f"{scratch}/landing").schema
    for attempt in ("first", "again"):
        stream = streams.landed_stream(spark, f"{scratch}/landing/*.parquet", schema, files_per_batch=None)
        chain = streams.start_silver(stream, ["id_caso", "modalidad"], f"{scratch}/silver", f"{scratch}/{attempt}")
        chain.processAllAvailable()
        chain.stop()
        rows = spark.read.parquet(f"{scratch}/silver_new").select("id_caso", "modalidad").collect()
        assert [tuple(r) for r in rows] == [("1", "x"), ("1", "x")]


def test_quality_stream_reads_only_checked_columns(spark, scratch, monkeypatch):
    # Made-up reports; no rule reads "modalidad", but the suite wants the column to exist.
    land(spark, f"{scratch}/landing", [("1", "x", "a"), (None, "x", "a"), ("2", None, "b")])
    rules = (quality.Rule(1, "not_null", "id_caso"), quality.Rule(2, "columns", required=("id_caso", "modalidad"), exact=True), quality.Rule(3, "row_count", min_value=2))
    validate_by, seen = quality.validate_by, []
    monkeypatch.setattr(quality, "validate_by", lambda batch, *args: seen.append(batch.columns) or validate_by(batch, *args))
    stream = streams.landed_stream(spark, f"{scratch}/landing/*.parquet", spark.read.parquet(f"{scratch}/landing").schema, files_per_batch=None)
    query = streams.start_quality_per_file(stream, quality.Suite("s", rules), ["id_caso", "modalidad"], f"{scratch}/reports", f"{scratch}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert seen == [["archivo", "id_caso"]]
    got = streams.read_batches(spark, f"{scratch}/reports").select("archivo", "rule_id", "evaluated", "unexpected", "success").collect()
    assert {tuple(r) for r in got} == {
        ("a", 1, 2, 1, False), ("a", 2, 2, 0, True), ("a", 3, 2, 0, True), ("b", 1, 1, 0, True), ("b", 2, 2, 0, True), ("b", 3, 1, 1, False)
    }
