"""Window operators over entity histories.

All windows are partitioned by an entity key (a security or a firm), so the
rows of one entity meet in one task and entities spread over the cluster;
none of them uses an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions.dates import month_index


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def calendar_lag(
    df: DataFrame,
    keys: Sequence[str] | str,
    period: Column,
    col: str,
    n: int = 1,
    alias: str | None = None,
) -> DataFrame:
    """The value of ``col`` exactly ``n`` periods earlier; NULL after a gap.

    ``period`` is an integer index where consecutive periods differ by 1
    (``month_index(date)`` or ``year``).  Needs unique (keys, period).
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(period).rangeBetween(-n, -n)
    return df.withColumn(alias or f"{col}_lag", F.max(F.col(col)).over(w))


def monthly_lag(df: DataFrame, keys, date: str, col: str, n: int = 1, alias: str | None = None) -> DataFrame:
    return calendar_lag(df, keys, month_index(F.col(date)), col, n, alias)


def row_lag(df: DataFrame, keys, order: Sequence[str] | str, col: str, alias: str | None = None) -> DataFrame:
    """The previous row's ``col`` in ``order``, whatever the gap."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn(alias or f"{col}_prev", F.lag(col).over(w))


def observation_number(df: DataFrame, keys, order, alias: str = "count") -> DataFrame:
    """Zero-based position of each row in its entity's history."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn(alias, (F.row_number().over(w) - 1).cast("int"))


def latest_per_group(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """One whole row per group: the first in ``order`` (give descending columns for 'latest').

    ``order`` must end in columns that break every tie, so the pick does not
    depend on physical row order.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def rebase_to_latest(series: DataFrame, date: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Divide ``col`` by its value on the latest ``date`` (per ``by`` group).

    The latest value is read with a whole-frame window over each series in
    date order, so no join is needed.  Without ``by`` the window spans one
    series, which has one row per period: that bounded calendar is the one
    kind of input where an unpartitioned window is acceptable.
    """
    whole = Window.partitionBy(*list(by)).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return series.withColumn(col, F.try_divide(F.col(col), F.last(col).over(whole)))
