"""Legacy date encodings as Spark expressions.

Two-digit years need an explicit century pivot: Spark's own two-digit-year parsing reads
'99' as 2099, which is wrong for mainframe data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yymmdd_to_date(text: Column, pivot: int = 50) -> Column:
    """Six digits YYMMDD to a date: YY below ``pivot`` is 20YY, otherwise 19YY.

    Null when the text is not six digits or not a real calendar date (000000, spaces).
    """
    valid = F.coalesce(text.rlike("^[0-9]{6}$"), F.lit(False))
    yy = F.substring(text, 1, 2).try_cast("int")
    century = F.when(yy < pivot, F.lit("20")).otherwise(F.lit("19"))
    full = F.concat(century, text)
    return F.when(valid, F.try_to_date(full, "yyyyMMdd"))


def mmddyy_to_date(text: Column, pivot: int = 50) -> Column:
    """Six digits MMDDYY to a date with the same pivot rule."""
    valid = F.coalesce(text.rlike("^[0-9]{6}$"), F.lit(False))
    return F.when(valid, yymmdd_to_date(F.concat(F.substring(text, 5, 2), F.substring(text, 1, 4)), pivot))


def yyyymmdd_to_date(text: Column) -> Column:
    """Eight digits YYYYMMDD to a date; null when not a real date."""
    valid = F.coalesce(text.rlike("^[0-9]{8}$"), F.lit(False))
    return F.when(valid, F.try_to_date(text, "yyyyMMdd"))


def is_calendar_date(text: Column) -> Column:
    """True when ``text`` is exactly eight digits forming a real date."""
    return F.coalesce(yyyymmdd_to_date(text).isNotNull(), F.lit(False))


def mdy_slash_to_date(text: Column) -> Column:
    """'M/D/YYYY' (leading zeros optional) to a date; null when malformed or not a real date."""
    ok = F.coalesce(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.lit(False))
    m = F.lpad(F.regexp_extract(text, r"^([0-9]+)/", 1), 2, "0")
    d = F.lpad(F.regexp_extract(text, r"^[0-9]+/([0-9]+)/", 1), 2, "0")
    y = F.regexp_extract(text, r"/([0-9]{4})$", 1)
    return F.when(ok, F.try_to_date(F.concat(y, m, d), "yyyyMMdd"))


def slashed_mmddyy_to_date(text: Column, pivot: int = 50) -> Column:
    """'MM/DD/YY' to a date with the century pivot."""
    ok = F.coalesce(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"), F.lit(False))
    return F.when(ok, mmddyy_to_date(F.regexp_replace(text, "/", ""), pivot))


def yy_to_year(text: Column, pivot: int = 50) -> Column:
    """Two-digit year to a four-digit year with the century pivot (partial date: an int)."""
    yy = F.when(F.coalesce(text.rlike("^[0-9]{2}$"), F.lit(False)), text.cast("int"))
    return F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)


def yyymmdd_to_date(digits: Column, base_year: int = 1900) -> Column:
    """Seven digits YYYMMDD, the year counted from ``base_year`` (e.g. 1260315 -> 2026-03-15)."""
    ok = F.coalesce(digits.rlike("^[0-9]{7}$"), F.lit(False))
    year = F.substring(digits, 1, 3).cast("int") + F.lit(base_year)
    text = F.concat(F.lpad(year.cast("string"), 4, "0"), F.substring(digits, 4, 4))
    return F.when(ok, F.try_to_date(text, "yyyyMMdd"))


def yyyddd_to_date(digits: Column, base_year: int = 1800) -> Column:
    """Six digits YYYDDD: year counted from ``base_year`` and the day of that year."""
    ok = F.coalesce(digits.rlike("^[0-9]{6}$"), F.lit(False))
    year = F.substring(digits, 1, 3).cast("int") + F.lit(base_year)
    day = F.substring(digits, 4, 3).cast("int")
    first = F.try_to_date(F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("0101")), "yyyyMMdd")
    date = F.date_add(first, day - 1)
    return F.when(ok & (day >= 1) & (F.year(date) == year), date)


def yyy_to_year(digits: Column, base_year: int = 1800) -> Column:
    """Three digits YYY counted from ``base_year`` (partial date: an int year)."""
    return F.when(F.coalesce(digits.rlike("^[0-9]{3}$"), F.lit(False)), digits.cast("int") + F.lit(base_year))


def year_month_text(digits: Column) -> Column:
    """Digits YYYYMM (e.g. from a packed year-month) kept as 'YYYY-MM' when the month is real."""
    ok = F.coalesce(digits.rlike("^[0-9]{6}$"), F.lit(False)) & F.substring(digits, 5, 2).cast("int").between(1, 12)
    return F.when(ok, F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2)))


def year_quarter_text(digits: Column) -> Column:
    """Digits YYYYQ kept as 'YYYY-Qn' when the quarter is 1-4."""
    ok = F.coalesce(digits.rlike("^[0-9]{5}$"), F.lit(False)) & F.substring(digits, 5, 1).cast("int").between(1, 4)
    return F.when(ok, F.concat(F.substring(digits, 1, 4), F.lit("-Q"), F.substring(digits, 5, 1)))
