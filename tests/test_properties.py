"""Properties: ANSI-mode independence and numeric parsing against a Python reading of the grammar."""

from __future__ import annotations

import math
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegate.functions import numbers
from lakegate.plans import gold
from lakegate.plans import incidents as inc
from lakegate.operators import quality

GRAMMAR = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))[ \t\n\x0b\f\r]*$")


def python_reading(text):
    m = GRAMMAR.match(text)
    if not m:
        return None, None
    body = m.group(1)
    value = float(body)
    whole = int(Decimal(body))
    return value, whole if -(2**31) <= whole < 2**31 else None


TEXT = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,12}(\.[0-9]{0,6})?[ \t]?\Z", fullmatch=True),
    st.text(alphabet="0123456789+-.,eE _aN\t ", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_numeric_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(numbers.as_number(F.col("v")), numbers.truncated(F.col("v")), numbers.is_positive_whole(F.col("v"))).collect()
    for v, (num, whole, positive) in zip(values, got):
        value, truncated = python_reading(v)
        assert (num is None) == (value is None), v
        if value is not None:
            assert math.isclose(num, value, rel_tol=0, abs_tol=0) or num == value, v
        assert whole == truncated, v
        assert positive == (value is not None and int(Decimal(GRAMMAR.match(v).group(1))) > 0), v


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    def snapshot():
        report = sorted(tuple(r) for r in quality.validate(inc.bronze(spark, sf001), inc.suite(spark, sf001)).collect())
        silver = inc.silver(spark, sf001)
        cases = sorted(tuple(r) for r in gold.cases_by_modality(silver).collect())
        ages = sorted(tuple(r) for r in gold.mean_age_by_sex(silver).collect())
        return report, cases, ages

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = snapshot()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = snapshot()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
