"""File-level behaviour of publishing jobs: gates, restarts, overwrite, single files."""

from __future__ import annotations

import datetime
import glob
import os

from pyspark.sql import functions as F

from lakegate.operators import quality
from lakegate.plans import gold
from lakegate.plans import incidents as inc
from lakegate.sources.tables import read_table


def _passing_bronze(spark, folder):
    """Bronze without the rows that break a zero-tolerance rule, so the suite passes."""
    b = inc.bronze(spark, folder)
    return b.where(F.col("conducta").rlike("^Extorsi") & F.col("fecha_hecho").isNotNull() & F.col("fecha_ingestion").isNotNull())


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_gold_is_one_ordered_file(spark, sf001, scratch):
    write = gold.write_gold(spark, inc.silver(spark, sf001), {inc.GOLD_CASES: f"{scratch}/c", inc.GOLD_AGE: f"{scratch}/a"})
    assert dict(write)[inc.GOLD_CASES] > 0
    files = glob.glob(os.path.join(_local(scratch), "c", "*.parquet"))
    assert len(files) == 1
    rows = [tuple(r) for r in read_table(spark, f"{scratch}/c").collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_export_positions_follow_stored_order(spark, sf001):
    rows = export = gold.export_gold_single_file(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.modalidad, r.total_casos) for r in export] == sorted(
        ((r.modalidad, r.total_casos) for r in export), key=lambda x: (-x[1], x[0])
    )


def test_verdict_row_on_failure(spark):
    df = spark.createDataFrame([(None,)], "c string")
    report = quality.validate(df, quality.Suite("s", (quality.Rule(3, "not_null", "c"), quality.Rule(1, "row_count", min_value=1))))
    row = quality.verdict(report, "s").collect()[0]
    assert (row.success, row.rules, row.failed_rules, row.failed_ids) == (False, 2, 1, [3])


def made_up_deliveries(spark, n):
    """Invented reports of ``n`` files, each repeating one row of the file before; and their manifest."""
    rows = [(str(k), f"m{k % 3}", f"f{i:02}.csv") for i in range(n) for k in (2 * i, 2 * i + 1, 2 * i + 2)]
    reports = spark.createDataFrame(rows, "id_caso string, modalidad string, archivo string")
    files = spark.createDataFrame([(i, f"f{i:02}.csv", datetime.datetime(2024, 1, i + 1)) for i in range(n)], "file_id long, archivo string, landed_at timestamp_ntz")
    return reports, files
