"""Typed parsing of registry text: amounts, dates and load-stamp calendars.

Parsers are strict and total: anything that is not a well-formed value
becomes NULL instead of failing the job, whatever the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.text import _col, strip_spaces

# A plain signed decimal: digits with an optional fractional part, no
# exponent and no thousands separator.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

AMOUNT_TYPE = "decimal(18,2)"


def parse_amount(c: Column | str, decimal_mark: str = ",") -> Column:
    """Registry amount text to ``decimal(18,2)``.

    The value is stripped, the decimal mark becomes '.', and only a plain
    signed decimal that fits ``decimal(18,2)`` survives; ``1.234,56``,
    ``1e5``, ``abc`` and blanks give NULL.
    """
    s = strip_spaces(c)
    if decimal_mark != ".":
        s = F.replace(s, F.lit(decimal_mark), F.lit("."))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(AMOUNT_TYPE))


def parse_ymd(c: Column | str) -> Column:
    """``YYYYMMDD`` text to a date: exactly eight digits, a real calendar
    date, year at least 1. Sentinels such as ``0`` and ``00000000`` and
    invalid days such as ``20210229`` give NULL."""
    s = strip_spaces(c)
    ok = s.rlike(r"^[0-9]{8}$") & (F.substring(s, 1, 4) != F.lit("0000"))
    return F.when(ok, F.try_to_date(s, "yyyyMMdd"))


def parse_dmy(c: Column | str) -> Column:
    """``d/m/yyyy`` text (one- or two-digit day and month) to a date."""
    s = strip_spaces(c)
    ok = s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & ~s.endswith("/0000")
    return F.when(ok, F.try_to_date(s, "d/M/yyyy"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def year_boundaries(start: Column | str, as_of: Column) -> Column:
    """Whole calendar-year boundaries crossed from ``start`` to ``as_of``
    (31 December to 1 January counts 1); NULL when ``start`` is NULL."""
    return (F.year(as_of) - F.year(_col(start))).cast("long")
