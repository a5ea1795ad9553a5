"""Column expressions shared by the operators; all are Spark built-ins."""

from lakegate.functions.dates import (
    compact_date,
    date_shape,
    dmy_time,
    incident_date,
    incident_month,
    ingestion_date,
    iso_date,
    iso_datetime,
    month_index,
    month_label,
)
from lakegate.functions.numbers import as_number, is_numeric, truncated, truncated_value
from lakegate.functions.text import (
    NULL_TOKENS,
    has_mojibake,
    nullify_token,
    repair_mojibake,
    strip_spaces,
)

__all__ = [
    "NULL_TOKENS",
    "as_number",
    "compact_date",
    "date_shape",
    "dmy_time",
    "has_mojibake",
    "incident_date",
    "incident_month",
    "ingestion_date",
    "is_numeric",
    "iso_date",
    "iso_datetime",
    "month_index",
    "month_label",
    "nullify_token",
    "repair_mojibake",
    "strip_spaces",
    "truncated",
    "truncated_value",
]
