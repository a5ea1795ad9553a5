"""Date text.

Dates are never stored typed in bronze or silver.  These expressions recognise
the written shapes exactly (a regular expression fixes the shape, a try-cast
checks that the calendar date and time exist) and return typed values or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\z"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
COMPACT_DATE = r"^(\d{4})(\d{2})(\d{2})\z"
DMY_TIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"
LEADING_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})"
LEADING_DMY_DATE = r"^(\d{2})/(\d{2})/(\d{4})"


def _date_from(c: Column, pattern: str, y: tuple[int, int], m: tuple[int, int], d: tuple[int, int]) -> Column:
    """DATE built from fixed character positions once ``pattern`` has fixed the shape."""
    text = F.concat_ws("-", F.substring(c, *y), F.substring(c, *m), F.substring(c, *d))
    return F.when(c.rlike(pattern), text.try_cast("date"))


# Character positions (start, length) of year, month and day in each written shape.
YMD = ((1, 4), (6, 2), (9, 2))
COMPACT = ((1, 4), (5, 2), (7, 2))
DMY = ((7, 4), (4, 2), (1, 2))


def iso_date(c: Column) -> Column:
    """DATE of a valid 'YYYY-MM-DD' cell, else NULL."""
    return _date_from(c, ISO_DATE, *YMD)


def compact_date(c: Column) -> Column:
    """DATE of a valid 'YYYYMMDD' cell, else NULL."""
    return _date_from(c, COMPACT_DATE, *COMPACT)


def iso_datetime(c: Column) -> Column:
    """TIMESTAMP_NTZ of a valid 'YYYY-MM-DDTHH:MM:SS' cell, else NULL."""
    return F.when(c.rlike(ISO_DATETIME), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def dmy_time(c: Column) -> Column:
    """TIMESTAMP_NTZ of a valid 'DD/MM/YYYY HH:MM' cell (seconds 0), else NULL."""
    text = F.regexp_replace(c, DMY_TIME, "$3-$2-$1 $4:$5:00")
    return F.when(c.rlike(DMY_TIME), text.try_cast("timestamp_ntz"))


def incident_timestamp(c: Column) -> Column:
    """Date and time of an incident written either way, else NULL."""
    return F.coalesce(iso_datetime(c), dmy_time(c))


def incident_date(c: Column) -> Column:
    """DATE of a valid leading 'YYYY-MM-DD' or 'DD/MM/YYYY'; anything may follow."""
    return F.coalesce(_date_from(c, LEADING_ISO_DATE, *YMD), _date_from(c, LEADING_DMY_DATE, *DMY))


def ingestion_date(c: Column) -> Column:
    """DATE of a valid 'YYYY-MM-DD' or 'YYYYMMDD' cell, else NULL."""
    return F.coalesce(iso_date(c), compact_date(c))


def month_label(d: Column) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(d, "yyyy-MM")


def incident_month(c: Column) -> Column:
    """'YYYY-MM' of the incident date text, NULL when it has no valid leading date."""
    return month_label(incident_date(c))


def month_index(d: Column) -> Column:
    """Months since year 0, so calendar-month arithmetic is integer arithmetic."""
    return F.year(d) * 12 + F.month(d) - 1


def month_name(index: Column) -> Column:
    """'YYYY-MM' of a month index."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def date_shape(c: Column) -> Column:
    """Name of the written shape of a date cell, for profiling deliveries."""
    return (
        F.when(c.isNull(), "null")
        .when(iso_datetime(c).isNotNull(), "iso_datetime")
        .when(iso_date(c).isNotNull(), "iso_date")
        .when(compact_date(c).isNotNull(), "compact_date")
        .when(dmy_time(c).isNotNull(), "dmy_time")
        .when(c.rlike(LEADING_ISO_DATE) & _date_from(c, LEADING_ISO_DATE, *YMD).isNull(), "invalid_iso")
        .otherwise("other")
    )
