"""Joins of dated facts to validity intervals.

Both bounds are inclusive and a NULL end is open.  The join is an equi-join
on the entity key with the date range as a residual predicate, so Spark
plans a hash or sort-merge join on the key (or broadcasts the interval side
when its measured size is under the broadcast threshold) instead of a
Cartesian product.  Overlapping intervals match a fact more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def contains(date: Column, start: Column, end: Column) -> Column:
    """``start <= date <= end`` with a NULL end treated as open."""
    return (date >= start) & (end.isNull() | (date <= end))


def _condition(facts: DataFrame, intervals: DataFrame, keys: Sequence[tuple[str, str]], date: str, start: str, end: str) -> Column:
    cond = F.lit(True)
    for fk, ik in keys:
        cond = cond & (facts[fk] == intervals[ik])
    return cond & contains(facts[date], intervals[start], intervals[end])


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[tuple[str, str]] | str,
    date: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Attach to each fact the attributes of every interval of its key that contains ``date``.

    ``keys`` pairs fact and interval key columns; a single name means the same
    name on both sides (the interval copy is dropped from the output).
    """
    if isinstance(keys, str):
        keys = [(keys, keys)]
    same = [ik for fk, ik in keys if fk == ik]
    renamed = intervals
    for ik in same:
        renamed = renamed.withColumnRenamed(ik, f"__iv_{ik}")
    pairs = [(fk, f"__iv_{ik}" if ik in same else ik) for fk, ik in keys]
    joined = facts.join(renamed, _condition(facts, renamed, pairs, date, start, end), how)
    return joined.drop(*[f"__iv_{ik}" for ik in same])


def interval_semi_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[tuple[str, str]] | str,
    date: str,
    start: str,
    end: str,
) -> DataFrame:
    """Facts that fall in at least one interval of their key; never multiplies rows."""
    if isinstance(keys, str):
        keys = [(keys, keys)]
    renamed = intervals
    pairs = []
    for fk, ik in keys:
        new = f"__iv_{ik}"
        renamed = renamed.withColumnRenamed(ik, new)
        pairs.append((fk, new))
    for col in {start, end}:
        renamed = renamed.withColumnRenamed(col, f"__iv_{col}")
    cond = F.lit(True)
    for fk, ik in pairs:
        cond = cond & (facts[fk] == renamed[ik])
    cond = cond & contains(facts[date], renamed[f"__iv_{start}"], renamed[f"__iv_{end}"])
    return facts.join(renamed, cond, "left_semi")
