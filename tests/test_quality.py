"""Quality rules: boundaries, missing columns, suites from the rules table, failing batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakegate.operators import quality
from lakegate.operators.quality import Rule, Suite
from lakegate.plans import incidents as inc


def _one(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return quality.validate(df, Suite("t", (rule,))).collect()[0]


def test_between_mostly_boundary(spark):
    rule = Rule(1, "between", "c", 12, 90, mostly=0.8)
    assert _one(spark, ["50"] * 16 + ["5"] * 4, rule).success
    assert not _one(spark, ["50"] * 15 + ["5"] * 5 + [None] * 80, rule).success


def test_not_null_mostly_boundary(spark):
    rule = Rule(1, "not_null", "c", mostly=0.85)
    assert _one(spark, ["x"] * 17 + [None] * 3, rule).success
    assert not _one(spark, ["x"] * 16 + [None] * 4, rule).success


def test_between_truncates(spark):
    r = _one(spark, ["11", "12", "90", "91", "90.9", "11.9"], Rule(1, "between", "c", 12, 90))
    assert (r.evaluated, r.unexpected, r.unparseable) == (6, 3, 0)


def test_unparseable_policy(spark):
    assert _one(spark, ["abc"], Rule(1, "between", "c", 1, 1)).success
    failing = _one(spark, ["abc"], Rule(1, "between", "c", 1, 1, unparseable="fail"))
    assert not failing.success and failing.unparseable == 1


def test_regex_is_a_search(spark):
    r = _one(spark, ["2024-99-99T00:00", "01/02/2024"], Rule(1, "regex", "c", pattern=r"^\d{4}-\d{2}-\d{2}"))
    assert r.unexpected == 1


def test_in_set_exact(spark):
    r = _one(spark, ["Hombre", "hombre", " Mujer", None], Rule(1, "in_set", "c", values=("Hombre", "Mujer")))
    assert (r.evaluated, r.unexpected) == (3, 2)


def test_empty_column_passes(spark):
    assert _one(spark, [None, None], Rule(1, "between", "c", 1, 2, mostly=0.9)).success


def test_row_count_bounds(spark):
    assert _one(spark, ["a"], Rule(1, "row_count", min_value=1)).success
    assert not _one(spark, ["a", "b"], Rule(1, "row_count", min_value=1, max_value=1)).success


def test_missing_column_is_a_failed_row(spark):
    df = spark.createDataFrame([("x",)], "a string")
    suite = Suite("t", (Rule(1, "not_null", "b"), Rule(2, "columns", required=("a", "b")), Rule(3, "not_null", "a")))
    rows = {r.rule_id: r for r in quality.validate(df, suite).collect()}
    assert not rows[1].success and "missing column" in rows[1].detail
    assert not rows[2].success and rows[2].unexpected == 1
    assert rows[3].success


def test_columns_exact(spark):
    df = spark.createDataFrame([("x", "y")], "a string, b string")
    r = quality.validate(df, Suite("t", (Rule(1, "columns", required=("a",), exact=True),))).collect()[0]
    assert not r.success and r.unexpected == 1


def test_raising_mostly_never_turns_failure_into_pass(spark):
    values = ["50"] * 7 + ["5"] * 3
    verdicts = [_one(spark, values, Rule(1, "between", "c", 12, 90, mostly=m)).success for m in (0.5, 0.7, 0.71, 0.9)]
    assert verdicts == sorted(verdicts, reverse=True)


def test_bronze_suite_loads_fifteen_rules(spark, sf001):
    suite = inc.suite(spark, sf001)
    assert len(suite.rules) == 15 and [r.rule_id for r in suite.rules] == list(range(1, 16))


def test_report_is_one_scan(spark, sf001):
    report = quality.validate(inc.bronze(spark, sf001), inc.suite(spark, sf001))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1


def _bronze(spark, sf001):
    return inc.bronze(spark, sf001)


@pytest.mark.parametrize(
    "change,failing",
    [
        (lambda df: df.limit(0), {1}),
        (lambda df: df.drop("latitud"), {2, 9}),
        (lambda df: df.withColumn("conducta", F.lit("Hurto")), {3}),
        (lambda df: df.withColumn("fecha_hecho", F.lit(None).cast("string")), {4}),
        (lambda df: df.withColumn("cantidad", F.lit("2")), {6}),
        (lambda df: df.withColumn("edad", F.lit(None).cast("string")), {14}),
    ],
)
def test_failing_batches(spark, sf001, change, failing):
    suite = inc.suite(spark, sf001)
    df = change(_bronze(spark, sf001).where(F.col("conducta").rlike("^Extorsi") | F.col("conducta").isNull()))
    failed = {r.rule_id for r in quality.validate(df, suite).collect() if not r.success}
    assert failing <= failed


def test_enforce_raises_with_report(spark):
    df = spark.createDataFrame([(None,)], "c string")
    with pytest.raises(quality.DataQualityError) as err:
        quality.enforce(df, Suite("t", (Rule(7, "not_null", "c"),)))
    assert err.value.failed_ids == [7] and len(err.value.report) == 1


def test_row_flags(spark):
    df = spark.createDataFrame([("5", None), ("50", "x")], "c string, d string")
    rules = (Rule(1, "between", "c", 12, 90), Rule(2, "not_null", "d"))
    got = [r[0] for r in df.select(quality.failed_rule_ids(rules, df.columns)).collect()]
    assert got == [[1, 2], []]
