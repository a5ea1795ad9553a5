"""Numeric text.

Bronze and silver hold every value as text.  A cell is numeric when, after outer
white space, it is an optional sign followed by digits with an optional point and
more digits, or by a point and digits.  Commas, exponents, underscores, 'NaN',
'Infinity' and empty text are not numeric.  Reading numbers this way, instead of
relying on implicit casts, gives the same answer with ANSI mode on or off.

Every function runs one regular-expression extraction, ``numeric_body``; the
value, the truncation and the test derive from that text with plain string
functions and casts.  Callers that need several of them for one column can
compute the body once (``numeric_body``) and pass it on (``from_body`` forms).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$"


# Numeric text whose value rounded toward zero is at least 1: no minus sign and a
# whole part of at least one non-zero digit.
POSITIVE_WHOLE_PATTERN = r"^\s*\+?0*[1-9][0-9]*(?:\.[0-9]+)?\s*$"


def is_positive_whole(c: Column) -> Column:
    """True when the text is numeric and above 0 once rounded toward zero (one regex test)."""
    return c.cast("string").rlike(POSITIVE_WHOLE_PATTERN)


def numeric_body(c: Column) -> Column:
    """The signed number text without outer white space; '' when not numeric, NULL for NULL."""
    return F.regexp_extract(c.cast("string"), NUMERIC_PATTERN, 1)


def is_numeric_body(body: Column) -> Column:
    return body != ""


def number_from_body(body: Column) -> Column:
    return F.when(body != "", body.try_cast("double"))


def _integer_text(body: Column) -> Column:
    whole = F.substring_index(body, ".", 1)
    return F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)


def truncated_value_from_body(body: Column) -> Column:
    return F.when(body != "", _integer_text(body).try_cast("double"))


def truncated_from_body(body: Column) -> Column:
    return F.when(body != "", _integer_text(body).try_cast("int"))


def is_numeric(c: Column) -> Column:
    """True when the text is numeric, False when not, NULL when the cell is NULL."""
    return is_numeric_body(numeric_body(c))


def as_number(c: Column) -> Column:
    """The exact decimal value of numeric text as DOUBLE, NULL otherwise."""
    return number_from_body(numeric_body(c))


def truncated_value(c: Column) -> Column:
    """Numeric text rounded toward zero, as DOUBLE (no range limit); NULL if not numeric."""
    return truncated_value_from_body(numeric_body(c))


def truncated(c: Column) -> Column:
    """Numeric text rounded toward zero as INT; NULL if not numeric or outside INT."""
    return truncated_from_body(numeric_body(c))


def as_decimal(c: Column, precision: int = 38, scale: int = 18) -> Column:
    """Numeric text as an exact DECIMAL, for arithmetic that must not round (grid cells)."""
    body = numeric_body(c)
    return F.when(body != "", body.try_cast(f"decimal({precision},{scale})"))
