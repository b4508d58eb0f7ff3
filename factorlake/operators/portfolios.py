"""Breakpoints and portfolio assignment.

Breakpoints are exact, linearly interpolated percentiles (``percentile``, the
value at position (n-1)p of the sorted group) computed over a reference
universe (usually NYSE) per cross-section, then applied to every row of the
cross-section.  One aggregate computes all edges of a cross-section; the
result has one row per cross-section (a date, or a date and a first label),
so it is broadcast back.  The percentile buffer holds one cross-section of
the reference universe, which is bounded by the number of listed securities,
not by the length of the panel.  ``approximate_breakpoints`` offers a
mergeable-sketch variant for very large cross-sections.

Labels are integers 1..k:
  * ``assign_from_edges`` with ``upper_ties=True`` uses [a, b) bins: a value
    equal to an edge goes to the upper bucket;
  * with ``upper_ties=False`` it uses (a, b] bins: a tie goes to the lower one.
A NULL value or missing edges give a NULL label.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def breakpoints(
    df: DataFrame,
    by: Sequence[str],
    specs: dict[str, tuple[str, Sequence[float]]],
    universe: Column | None = None,
) -> DataFrame:
    """Exact percentiles per ``by`` group over the rows where ``universe`` holds.

    ``specs`` maps an output name to (value column, probabilities); each output
    is an array of edges in probability order.  Groups without universe rows
    are absent (a left join then gives NULL labels).
    """
    src = df.where(universe) if universe is not None else df
    aggs = [F.percentile(F.col(col), [float(p) for p in probs]).alias(name) for name, (col, probs) in specs.items()]
    return src.groupBy(*by).agg(*aggs)


def approximate_breakpoints(
    df: DataFrame,
    by: Sequence[str],
    specs: dict[str, tuple[str, Sequence[float]]],
    universe: Column | None = None,
    accuracy: int = 1000,
) -> DataFrame:
    """As ``breakpoints`` but with ``percentile_approx``: bounded memory per group.

    Each edge is a value of the group whose rank is within n/accuracy of the
    target rank; values are not interpolated.
    """
    src = df.where(universe) if universe is not None else df
    aggs = [
        F.percentile_approx(F.col(col), [float(p) for p in probs], accuracy).alias(name)
        for name, (col, probs) in specs.items()
    ]
    return src.groupBy(*by).agg(*aggs)


def large_breakpoints(
    df: DataFrame,
    by: Sequence[str],
    specs: dict[str, tuple[str, Sequence[float]]],
    universe: Column | None = None,
    accuracy: int = 1000,
) -> DataFrame:
    """As ``breakpoints``, and equal to it, for cross-sections too large to sort in one task.

    The first pass brackets each wanted rank between two approximate percentiles. The second counts
    the values below the bracket, in each scan task, and orders only the distinct values inside it, about
    four in ``accuracy`` of the cross-section. The result has one row per cross-section, so brackets are broadcast.
    """
    src = df.where(universe) if universe is not None else df
    wanted = [(name, i, col, float(p)) for name, (col, probs) in specs.items() for i, p in enumerate(probs)]
    near = 2 / accuracy
    aggs = [
        F.struct(
            F.count(col).alias("n"), F.percentile_approx(col, max(p - near, 0.0), accuracy).cast("double").alias("low"),
            F.percentile_approx(col, min(p + near, 1.0), accuracy).cast("double").alias("high"),
        ).alias(f"{name} {i}")
        for name, i, col, p in wanted
    ]
    brackets = src.groupBy(*by).agg(*aggs)

    keys = {f"__{c}": c for c in by}
    sides = F.broadcast(brackets.select(*[F.col(c).alias(k) for k, c in keys.items()], *[f"`{name} {i}`" for name, i, _, _ in wanted]))
    joined = src.join(sides, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(k)) for k, c in keys.items()]))
    values = F.array(*[
        F.struct(F.lit(at).alias("at"), F.lit(p).alias("p"), F.col(f"`{name} {i}`").alias("bracket"), F.col(col).cast("double").alias("value"))
        for at, (name, i, col, p) in enumerate(wanted)
    ])
    rows = joined.select(*by, F.inline(values)).where("value IS NOT NULL")
    side = F.when(F.col("value") < F.col("bracket.low"), -1).when(F.col("value") > F.col("bracket.high"), 1).otherwise(0)
    rows = rows.select(*by, "at", "p", F.col("bracket.n").alias("n"), "value", side.alias("side"))
    # Of the values outside a bracket only the nearest one on each side can be wanted.
    counted = rows.groupBy(*by, "at", "p", "n", "side", F.when(F.col("side") == 0, F.col("value")).alias("inside")).agg(
        F.count(F.lit(1)).alias("copies"), F.when(F.col("side") < 0, F.max("value")).otherwise(F.min("value")).alias("value")
    )
    rank = F.sum("copies").over(Window.partitionBy(*by, "at").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    position = (F.col("n") - 1) * F.col("p")
    ends = [F.min(F.when(F.col("rank") > end(position), F.col("value"))) for end in (F.floor, F.ceil)]
    found = counted.withColumn("rank", rank).groupBy(*by, "at", "p", "n").agg(ends[0].alias("low"), ends[1].alias("high"))
    between = (F.ceil(position) - position) * F.col("low") + (position - F.floor(position)) * F.col("high")
    found = found.withColumn("edge", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between))
    edges = found.groupBy(*by).agg(*[F.max(F.when(F.col("at") == at, F.col("edge"))).alias(f"edge {at}") for at in range(len(wanted))])
    edges = edges.select(*[F.col(c).alias(k) for k, c in keys.items()], *[f"`edge {at}`" for at in range(len(wanted))])
    groups = brackets.select(*by).join(edges, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(k)) for k, c in keys.items()]), "left")
    arrays = []
    for name in specs:
        own = [F.col(f"`edge {at}`") for at, (other, *_) in enumerate(wanted) if other == name]
        arrays.append(F.when(own[0].isNotNull(), F.array(*own)).alias(name))
    return groups.select(*by, *arrays)


def quantile_probabilities(n: int) -> list[float]:
    """0, 1/n, ..., 1 computed as i/n (not by repeated addition)."""
    return [i / n for i in range(n + 1)]


def drop_outer(edges: Column) -> Column:
    """Distinct edges without the lowest and highest; NULL if fewer than two distinct edges."""
    distinct = F.array_distinct(edges)
    n = F.size(distinct)
    inner = F.filter(distinct, lambda e, i: (i > 0) & (i < n - 1))
    return F.when(edges.isNotNull() & (n >= 2), inner)


def assign_from_edges(value, edges, upper_ties: bool = True) -> Column:
    """1 + number of inner edges below ``value`` (``<=`` if ``upper_ties`` else ``<``)."""
    x, e = _c(value), _c(edges)
    if upper_ties:
        below = F.size(F.filter(e, lambda b: x >= b))
    else:
        below = F.size(F.filter(e, lambda b: x > b))
    return F.when(x.isNotNull() & e.isNotNull(), (below + 1).cast("int"))


def attach_breakpoints(df: DataFrame, bps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join one breakpoint row per cross-section back to its rows.

    The breakpoint side has one row per cross-section key; Spark broadcasts it
    where its size allows.
    """
    return df.join(bps, list(by), "left")


def sort_on(
    df: DataFrame,
    by: Sequence[str],
    variables: dict[str, tuple[str, Sequence[float]]],
    universe: Column | None = None,
    upper_ties: bool = True,
    quantile_style: bool = False,
) -> DataFrame:
    """Label each row on several variables with breakpoints from one aggregate.

    ``variables`` maps a label column to (value column, probabilities).  With
    ``quantile_style`` the probabilities include 0 and 1, duplicate edges are
    removed and the two ends are replaced by infinite ends; otherwise the
    probabilities are the inner edges themselves.
    """
    specs = {f"__bp_{label}": spec for label, spec in variables.items()}
    bps = breakpoints(df, by, specs, universe)
    out = attach_breakpoints(df, bps, by)
    labels = {}
    for label, (col, _) in variables.items():
        edges = F.col(f"__bp_{label}")
        if quantile_style:
            edges = drop_outer(edges)
        labels[label] = assign_from_edges(F.col(col), edges, upper_ties)
    return out.withColumns(labels).drop(*specs)


def independent_sort(df, by, variables, universe=None, upper_ties=True, quantile_style=False) -> DataFrame:
    """Label every variable on breakpoints of the same cross-section."""
    return sort_on(df, by, variables, universe, upper_ties, quantile_style)


def dependent_sort(
    df: DataFrame,
    by: Sequence[str],
    first: dict[str, tuple[str, Sequence[float]]],
    then: dict[str, tuple[str, Sequence[float]]],
    universe: Column | None = None,
    upper_ties: bool = True,
    quantile_style: bool = False,
) -> DataFrame:
    """Label ``first`` per cross-section, then ``then`` within each first-label group."""
    labelled = sort_on(df, by, first, universe, upper_ties, quantile_style)
    inner_by = list(by) + list(first)
    return sort_on(labelled, inner_by, then, universe, upper_ties, quantile_style)
