"""The learned rule suite against a plain reading of the same deliveries."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lakegate.operators import quality
from lakegate.plans import incidents as inc
from lakegate.plans import suites
from lakegate.sources.tables import read_table

NUMBER = re.compile(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*")


def number(text: str) -> float | None:
    found = NUMBER.fullmatch(text)
    return float(math.trunc(float(found[1]))) if found else None


def plain_suite(deliveries: dict[int, list[dict]], columns: list[str]) -> dict[tuple, tuple]:
    """Rules of accepted deliveries, worked out value by value."""
    found, teachers = {}, sorted(deliveries)[:-1]
    for column in columns:
        cells = [row[column] for lote in teachers for row in deliveries[lote] if row[column] is not None]
        numbers = sorted(n for n in map(number, cells) if n is not None)
        rules = {"not_null": (None, None, None, lambda v: v is not None, lambda v: True)}
        if cells and len(numbers) >= 0.8 * len(cells):
            low, high = (numbers[math.ceil(len(numbers) * p / 100) - 1] for p in (1, 99))
            rules["between"] = (low, high, None, lambda v, a=low, b=high: number(v) is None or a <= number(v) <= b, lambda v: v is not None)
        elif cells:
            common = sorted(v for v, n in Counter(cells).items() if n * 100 >= len(cells))
            rules["in_set"] = (None, None, tuple(common), lambda v, c=common: v in c, lambda v: v is not None)
        for kind, (low, high, values, fits, judged) in rules.items():
            shares = []
            for rows in deliveries.values():
                some = [row[column] for row in rows if judged(row[column])]
                shares.append(sum(map(fits, some)) / len(some) if some else 1.0)
            mostly = next((m for m in (1.0, 0.99, 0.95, 0.85, 0.8) if min(shares) >= m), None)
            if mostly:
                found[kind, column] = (low, high, values, mostly)
    return found


def test_suite_matches_a_plain_reading(spark, sf001, scratch):
    rows = read_table(spark, inc.table_path(sf001, "refresh_batches"))
    columns = [c for c in rows.columns if c != "lote"]
    gate, deliveries = inc.suite(spark, sf001), {}
    for (lote,) in rows.select("lote").distinct().collect():
        delivery = rows.where(rows.lote == lote).drop("lote")
        if all(r.success for r in quality.validate(delivery, gate).collect()):
            deliveries[lote] = [r.asDict() for r in delivery.collect()]
    if len(deliveries) < 2:
        pytest.skip("fewer than two accepted deliveries")
    got = suites.rule_suite_from_history(spark, sf001, scratch).collect()
    assert {(r.kind, r.column_name): (r.min_value, r.max_value, tuple(r.value_set) if r.value_set is not None else None, r.mostly) for r in got} == plain_suite(deliveries, columns)

    learned = quality.suite_from_table(read_table(spark, scratch), "learned")
    newest = rows.where(rows.lote == max(deliveries)).drop("lote")
    assert all(r.success for r in quality.validate(newest, learned).collect())


def test_percentiles_of_far_apart_numbers(spark):
    values = [-5_000_000.0, *[float(i) for i in range(97)], 3_000_000.0, 9_000_000.0]
    counts = spark.createDataFrame([("a", v, 1) for v in values] + [("b", 7.0, 3)], "k string, value double, n long")
    got = {r.k: (r.p1, r.p50, r.p99) for r in suites.percentiles(counts, "k", (1, 50, 99)).collect()}
    assert got == {"a": (-5_000_000.0, 48.0, 3_000_000.0), "b": (7.0, 7.0, 7.0)}
