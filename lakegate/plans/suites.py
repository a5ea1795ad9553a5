"""Rule suites learned from accepted deliveries, for columns that nobody wrote rules for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakegate.functions.numbers import truncated_value
from lakegate.operators import profiling, quality
from lakegate.plans import incidents as inc
from lakegate.session import cut_lineage, fresh_dir
from lakegate.sources.tables import read_table, write_table

TOLERANCES = (1.0, 0.99, 0.95, 0.85, 0.8)
NUMERIC_SHARE = 0.8
LEAST_PERCENT = 1
STEP = 1_000_000


def percentiles(counts: DataFrame, key: str, percents: Sequence[int]) -> DataFrame:
    """For each ``key`` the least ``value`` that at least p percent of its rows don't exceed, as columns p<percent>.

    ``counts`` has key, value (a whole number) and n.  Values are first ranked in
    steps of a million, then only within the steps that hold a percentile, so no
    task sorts all values of a key.
    """
    counts = cut_lineage(counts.withColumn("step", F.floor(F.col("value") / STEP)))
    steps = counts.groupBy(key, "step").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(key)
    steps = steps.withColumns({"upto": F.sum("n").over(whole.orderBy("step")), "total": F.sum("n").over(whole)})
    steps = cut_lineage(steps.select(key, "step", "upto", (F.col("upto") - F.col("n")).alias("before"), "total"))
    found = None
    for p in percents:
        holds = (F.col("upto") * 100 >= F.col("total") * p) & (F.col("before") * 100 < F.col("total") * p)
        inside = counts.join(steps.where(holds).select(key, "step", "before", "total"), [key, "step"])
        reached = F.col("before") + F.sum("n").over(Window.partitionBy(key).orderBy("value"))
        one = inside.withColumn("reached", reached).where(F.col("reached") * 100 >= F.col("total") * p).groupBy(key).agg(F.min("value").alias(f"p{p}"))
        found = one if found is None else found.join(one, key)
    return found


def draft_rules(cells: DataFrame, columns: Sequence[str]) -> list[quality.Rule]:
    """Rules that describe the cells (column_name, value): presence, and a range of numbers or a set of common texts.

    Only the learned bounds and sets reach the driver, at most 100 texts for each column.
    """
    counts = cut_lineage(cells.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    number = truncated_value(F.col("value")) + 0.0  # no negative zero
    sizes = counts.groupBy("column_name").agg(F.sum("n").alias("all"), F.sum(F.when(number.isNotNull(), F.col("n")).otherwise(0)).alias("numbers"))
    sizes = cut_lineage(sizes.withColumn("numeric", F.col("numbers") / F.col("all") >= NUMERIC_SHARE))
    numbers = counts.join(sizes.where("numeric").select("column_name"), "column_name").select("column_name", number.alias("value"), "n")
    ranges = percentiles(numbers.where("value is not null").groupBy("column_name", "value").agg(F.sum("n").alias("n")), "column_name", (1, 99))
    bounds = {r["column_name"]: (r["p1"], r["p99"]) for r in ranges.collect()}
    common = counts.join(sizes.where("not numeric"), "column_name").where(F.col("n") * 100 >= F.col("all") * LEAST_PERCENT)
    sets = {c: [] for (c,) in sizes.where("not numeric").select("column_name").collect()}
    for column, value in common.select("column_name", "value").collect():
        sets[column].append(value)
    rules = []
    for column in columns:
        rules.append(quality.Rule(len(rules) + 1, "not_null", column))
        if column in bounds:
            rules.append(quality.Rule(len(rules) + 1, "between", column, *bounds[column]))
        elif column in sets:
            rules.append(quality.Rule(len(rules) + 1, "in_set", column, values=tuple(sorted(sets[column]))))
    return rules


def learn_suite(deliveries: DataFrame, delivery: str, suite: quality.Suite, name: str) -> DataFrame:
    """A suite, in the form of the rules table, that all deliveries accepted by ``suite`` pass.

    The newest accepted delivery teaches nothing but must pass as well.  Each rule
    gets the strictest of ``TOLERANCES`` under which every accepted delivery
    passes it; rules that fail even the last are left out.  With fewer than two accepted
    deliveries there is nothing to learn from.
    """
    columns = [c for c in deliveries.columns if c != delivery]
    verdicts = cut_lineage(quality.verdict_by(quality.validate_by(deliveries, [delivery], suite, columns), [delivery]).where("passed").select(delivery))
    newest, number = verdicts.agg(F.max(delivery), F.count(F.lit(1))).first()
    schema = (
        "rule_id long, suite string, kind string, column_name string, min_value double, max_value double, value_set array<string>, "
        "pattern string, mostly double, required_columns array<string>, exact_match boolean, note string"
    )
    if number < 2:
        return deliveries.sparkSession.createDataFrame([], schema)
    accepted = deliveries.join(verdicts, delivery, "left_semi")
    rules = draft_rules(profiling.cells(accepted.where(F.col(delivery) < newest), columns), columns)
    report = quality.validate_by(accepted, [delivery], quality.Suite(name, tuple(rules)), columns)
    conform = F.when(F.col("evaluated") == 0, 1.0).otherwise((F.col("evaluated") - F.col("unexpected")) / F.col("evaluated"))
    worst = dict(report.groupBy("rule_id").agg(F.min(conform)).collect())
    rows = []
    for rule in rules:
        mostly = next((m for m in TOLERANCES if worst[rule.rule_id] >= m), None)
        if mostly is not None:
            values = list(rule.values) if rule.kind == "in_set" else None
            rows.append((len(rows) + 1, name, rule.kind, rule.column, rule.min_value, rule.max_value, values, None, mostly, None, None, None))
    return deliveries.sparkSession.createDataFrame(rows, schema)


def rule_suite_from_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Learn a rule suite from the accepted deliveries and store it as a rules table that the gate can run."""
    deliveries = read_table(spark, inc.table_path(tables_dir, "refresh_batches"))
    path = path or fresh_dir(spark, "learned_suite")
    write_table(learn_suite(deliveries, "lote", inc.suite(spark, tables_dir), "learned"), path, single_file=True, order_by=["rule_id"])
    return read_table(spark, path).select("kind", "column_name", "min_value", "max_value", "value_set", "mostly")
