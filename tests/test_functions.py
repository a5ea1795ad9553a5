"""Column expressions: numeric text, date text, spaces, tokens, mis-decoded text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakegate.functions import dates, numbers, text


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("r")).collect()]


NUMERIC_CASES = [
    ("25", 25.0, 25),
    ("25.5", 25.5, 25),
    ("0.5", 0.5, 0),
    (".5", 0.5, 0),
    ("-90.9", -90.9, -90),
    ("+7", 7.0, 7),
    ("  7\t", 7.0, 7),
    ("-0.5", -0.5, 0),
    ("3000000000", 3000000000.0, None),
    ("", None, None),
    ("abc", None, None),
    ("6,25", None, None),
    ("1e2", None, None),
    ("25d", None, None),
    ("1_0", None, None),
    ("NaN", None, None),
    ("Infinity", None, None),
    (".", None, None),
    ("-", None, None),
    ("25.", None, None),
]


@pytest.mark.parametrize("raw,value,whole", NUMERIC_CASES)
def test_numeric_text(spark, raw, value, whole):
    assert _eval(spark, [raw], numbers.as_number) == [value]
    assert _eval(spark, [raw], numbers.truncated) == [whole]
    assert _eval(spark, [raw], numbers.is_numeric) == [value is not None]


def test_numeric_null_stays_null(spark):
    assert _eval(spark, [None], numbers.as_number) == [None]
    assert _eval(spark, [None], numbers.truncated) == [None]


def test_truncated_value_has_no_range_limit(spark):
    assert _eval(spark, ["-3000000000.7"], numbers.truncated_value) == [-3000000000.0]


def test_strip_spaces_keeps_tabs_and_no_break_spaces(spark):
    assert _eval(spark, ["  a b  ", "\ta\t", " a ", " "], text.strip_spaces) == ["a b", "\ta\t", " a ", ""]


def test_tokens_are_whole_cell_and_case_sensitive(spark):
    values = ["SIN DATO", "Sin dato", "sin dato", "NA", "N/A", "NULL", "", "NA x", "null"]
    assert _eval(spark, values, text.nullify_token) == [None, None, "sin dato", None, None, None, None, "NA x", "null"]


def test_mojibake_repair(spark):
    values = ["ExtorsiÃ³n", "telefÃ³nica", "CompaÃ±Ã­a", "Extorsión", "¿Qué?", "ÃÃ³", "Ã", None, "Ã¿x"]
    assert _eval(spark, values, text.repair_mojibake) == [
        "Extorsión", "telefónica", "Compañía", "Extorsión", "¿Qué?", "Ãó", "Ã", None, "ÿx",
    ]


def test_mojibake_repair_is_idempotent_on_repaired_text(spark):
    once = _eval(spark, ["ExtorsiÃ³n a comerciante", "PrÃ©stamo"], text.repair_mojibake)
    assert _eval(spark, once, text.repair_mojibake) == once


def test_incident_date_shapes(spark):
    values = ["2024-02-29T10:00:00", "2023-02-29", "01/02/2024 10:00", "31/04/2024", "2023-13-05T00:00:00", "x2024-01-01", None]
    got = [d.isoformat() if d else None for d in _eval(spark, values, dates.incident_date)]
    assert got == ["2024-02-29", None, "2024-02-01", None, None, None, None]


def test_ingestion_date(spark):
    got = [d.isoformat() if d else None for d in _eval(spark, ["2024-02-01", "20240201", "20241301", "2024-2-1"], dates.ingestion_date)]
    assert got == ["2024-02-01", "2024-02-01", None, None]


def test_date_shapes(spark):
    values = ["2023-05-05T10:11:12", "2023-05-05", "20230505", "05/05/2023 10:11", "2023-13-05T00:00:00", "2023-05-05T25:00:00", "junk", None]
    assert _eval(spark, values, dates.date_shape) == [
        "iso_datetime", "iso_date", "compact_date", "dmy_time", "invalid_iso", "other", "other", "null",
    ]


def test_timestamps(spark):
    got = _eval(spark, ["2023-05-05T23:59:59", "2023-05-05T24:00:00", "05/05/2023 07:30", "31/02/2023 07:30"], dates.incident_timestamp)
    assert [str(v) if v else None for v in got] == ["2023-05-05 23:59:59", None, "2023-05-05 07:30:00", None]


@pytest.mark.parametrize("raw,value,whole", NUMERIC_CASES + [("007", 7.0, 7), ("00", 0.0, 0), ("-0", 0.0, 0), ("+1.5", 1.5, 1)])
def test_positive_whole_agrees_with_truncation(spark, raw, value, whole):
    assert _eval(spark, [raw], numbers.is_positive_whole) == [whole is not None and whole > 0 or (value is not None and value >= 1)]
