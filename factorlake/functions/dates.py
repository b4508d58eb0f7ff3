"""Calendar expressions: month alignment, period parsing and the July-June formation year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(date, shift: int = 0) -> Column:
    """First day of the month of ``date``, moved by ``shift`` months."""
    start = F.trunc(_c(date), "month")
    return F.add_months(start, shift) if shift else start


def month_end(date, shift: int = 0) -> Column:
    """Last day of the month of ``date``, moved by ``shift`` months.

    The shift is applied to the month start first: ``add_months`` on a month
    end can land before the target month end (30 June minus 6 is 30 December).
    """
    return F.last_day(month_start(date, shift))


def period_start(period, fmt: str = "yyyy-MM") -> Column:
    """Month-start date from a period text such as ``2020-07`` or ``202007``."""
    return F.to_date(_c(period).cast("string"), fmt)


def make_month(year, month) -> Column:
    return F.make_date(_c(year), _c(month), F.lit(1))


def formation_year(date) -> Column:
    """Formation year: the year of ``date`` six months earlier (July starts a year)."""
    return F.year(F.add_months(month_start(date), -6))


def formation_month(date) -> Column:
    """Month within the formation year: July is 1, June is 12."""
    return F.month(F.add_months(month_start(date), -6))


def sorting_date(date) -> Column:
    """Latest 1 July on or before ``date``."""
    return F.make_date(formation_year(date), F.lit(7), F.lit(1))


def report_available(datadate, rule: str = "july") -> Column:
    """When an annual report may be used.

    ``july``: 1 July of the next calendar year; ``june_end``: 30 June of the
    next year; ``six_months``: the month start six months after the report.
    """
    d = _c(datadate)
    if rule == "july":
        return F.make_date(F.year(d) + 1, F.lit(7), F.lit(1))
    if rule == "june_end":
        return F.make_date(F.year(d) + 1, F.lit(6), F.lit(30))
    if rule == "six_months":
        return month_start(d, 6)
    raise ValueError(f"unknown availability rule {rule!r}")


def date_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= col <= end``; either bound may be None (open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return df.where(cond)


def month_index(date) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    d = _c(date)
    return F.year(d) * 12 + F.month(d)
