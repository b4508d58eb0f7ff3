"""Portfolio aggregates: value-weighted returns, long-short spreads and cell pivots.

All are ordinary grouped aggregates, so Spark computes partial sums before
the shuffle (map-side combine) and only one small row per group and task
crosses the network, however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weighted_mean(ret, weight) -> Column:
    """sum(ret * w) / sum(w) over complete pairs; NULL when the weights sum to 0."""
    r, w = _c(ret), _c(weight)
    both = r.isNotNull() & w.isNotNull()
    return F.try_divide(F.sum(F.when(both, r * w)), F.sum(F.when(both, w)))


def complete_pairs(ret, weight) -> Column:
    r, w = _c(ret), _c(weight)
    return F.count(F.when(r.isNotNull() & w.isNotNull(), F.lit(1)))


def weighted_returns(df: DataFrame, by: Sequence[str], ret: str, weight: str, with_count: bool = True) -> DataFrame:
    """Value-weighted return per group, with the number of rows used as ``n``."""
    aggs = [weighted_mean(ret, weight).alias("ret")]
    if with_count:
        aggs.append(complete_pairs(ret, weight).alias("n"))
    return df.groupBy(*by).agg(*aggs)


def side_mean(ret, cond: Column) -> Column:
    """Mean of ``ret`` over the rows (cells) meeting ``cond``; NULL when there are none."""
    return F.avg(F.when(cond, _c(ret)))


def long_short(ret, long_cond: Column, short_cond: Column) -> Column:
    """Simple mean of the long cells minus that of the short cells, over the cells present."""
    return side_mean(ret, long_cond) - side_mean(ret, short_cond)


def extreme_spread(cells: DataFrame, date: str, label: str, ret: str = "ret") -> DataFrame:
    """Per date: mean over the other dimension at the highest label present minus the lowest.

    Returns (date, premium).
    """
    by_label = cells.groupBy(date, label).agg(F.avg(ret).alias("__avg"))
    return by_label.groupBy(date).agg(
        (F.max_by("__avg", label) - F.min_by("__avg", label)).alias("premium")
    )


def pivot_cells(df: DataFrame, by: Sequence[str], cell: str, value: Column, cells: Sequence[str]) -> DataFrame:
    """One column per listed cell value; the fixed list avoids a discovery job."""
    return df.groupBy(*by).pivot(cell, list(cells)).agg(value)
