"""Securities whose daily returns move together.

All pairs of a year are compared, but never as rows: the year's securities are dealt into
tiles of bounded size, and one task compares two tiles, a strip of each at a time, by products
of matrices. Only each security's best partners leave it. Every tile travels once for each tile
of its year, so tiles are as large as a task can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.plans.panels import security_days
from factorlake.sources.store import TableStore, materialize

MIN_DAYS = 120
PEERS = 10
TILE_SECURITIES = 25_000
STRIP_SECURITIES = 1000
DAYS_OF_YEAR = 366
# Correlations that agree to this many places count as equal: the rest is rounding noise.
PLACES = 12
PAIR_SCHEMA = "permno long, year int, peer long, corr double, n long"


def _matrices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Returns by security and day, measured from the first of the year, and which days have one."""
    days, returns = rows["days"].combine_chunks(), rows["returns"].combine_chunks()
    owner = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    at = days.flatten().to_numpy() - 1
    first = np.concatenate([[0], np.cumsum(days.value_lengths().to_numpy())[:-1]])
    flat = returns.flatten().to_numpy()
    present, values = np.zeros((len(days), DAYS_OF_YEAR)), np.zeros((len(days), DAYS_OF_YEAR))
    present[owner, at] = 1.0
    values[owner, at] = flat - flat[first][owner]
    return values, present


def correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``x`` with each of ``y`` over their common days, and the number of these days.

    Pairs that can't be compared get NaN: too few common days, or a side that doesn't move on them.
    """
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    square_x, square_y = n * ((x * x) @ has_y.T), n * (has_x @ (y * y).T)
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    fit = (n >= min_days) & (spread_x > 1e-12 * square_x) & (spread_y > 1e-12 * square_y)
    scale = np.sqrt(np.where(fit, spread_x, 1.0)) * np.sqrt(np.where(fit, spread_y, 1.0))
    corr = np.where(fit, np.clip((n * (x @ y.T) - sum_x * sum_y) / scale, -1.0, 1.0), np.nan)
    return np.round(corr, PLACES), n.astype(np.int64)


class Best:
    """The ``k`` highest correlations of each security of a strip so far; equal ones by smaller permno."""

    def __init__(self, own: np.ndarray, k: int):
        self.own, self.k = own, k
        self.floor = np.full(len(own), -np.inf)
        self.found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]

    def add(self, others: np.ndarray, corr: np.ndarray, n: np.ndarray) -> None:
        """Take what reaches the lowest of a full list; pairs that can't be compared are NaN and never do."""
        floor = self.floor
        if corr.shape[1] > self.k and np.isneginf(floor).any():  # lists not full yet: the strip's own best are enough
            floor = np.maximum(floor, -np.partition(np.where(np.isnan(corr), np.inf, -corr), self.k - 1, axis=1)[:, self.k - 1])
        row, column = np.nonzero(corr >= floor[:, None])
        more = row, others[column], corr[row, column], n[row, column]
        row, peer, corr, n = (np.concatenate(both) for both in zip(self.found, more, strict=True))
        order = np.lexsort((peer, -corr, row))
        place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        self.found = [column[order[place < self.k]] for column in (row, peer, corr, n)]
        last = order[place == self.k - 1]
        self.floor[row[last]] = corr[last]

    def columns(self) -> list[np.ndarray]:
        row, peer, corr, n = self.found
        return [self.own[row], peer, corr, n]


def returns_by_year(days: DataFrame, min_days: int) -> DataFrame:
    """Each security's ``returns`` of a year in the order of their ``days``, without those that can't have ``min_days`` of them.

    Repeated rows collapse in the sets that each task collects, before these are shuffled. Should a day
    have several returns, the lowest counts.
    """
    day = F.struct(F.dayofyear("date").cast("short").alias("day"), F.col("ret_excess").alias("ret"))
    known = days.where(F.col("ret_excess").isNotNull())
    years = known.groupBy("permno", F.year("date").alias("year")).agg(F.array_sort(F.collect_set(day)).alias("r")).where(F.size("r") >= min_days)
    years = years.withColumn("r", F.filter("r", lambda d, i: (i == 0) | (F.get("r", i - 1)["day"] < d["day"])))
    return years.select("permno", "year", F.col("r.day").alias("days"), F.col("r.ret").alias("returns"))


def yearly_peers(days: DataFrame, min_days: int = MIN_DAYS, k: int = PEERS, tile: int = TILE_SECURITIES, strip: int = STRIP_SECURITIES) -> DataFrame:
    """For every security and year the ``k`` others whose daily excess returns correlate most with its own.

    Two securities are compared over the days of the year on which both have a return, if
    there are at least ``min_days`` of them. A tie goes to the smaller permno. Repeated rows of ``days`` count once.
    """
    years = materialize(returns_by_year(days, min_days))
    # One row per calendar year.
    tiles = years.groupBy("year").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    placed = years.join(F.broadcast(tiles), "year").withColumn("tile", F.pmod(F.xxhash64("permno"), F.col("tiles")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = placed.select("permno", "year", "days", "returns", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("permno")
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        sides = []
        for side in dict.fromkeys((low, high)):
            members = rows.filter(pc.equal(rows["tile"], side))
            sides.append([members.slice(top, strip) for top in range(0, len(members), strip)])
        best = [[Best(part["permno"].to_numpy(), k) for part in side] for side in sides]
        for i, part in enumerate(sides[0]):
            x, has_x = _matrices(part)
            for j in range(i if low == high else 0, len(sides[-1])):
                same, a, b = low == high and i == j, best[0][i], best[-1][j]
                y, has_y = (x, has_x) if same else _matrices(sides[-1][j])
                corr, n = correlations(x, has_x, y, has_y, min_days)
                if same:
                    corr = np.triu(corr, 1) + np.triu(corr, 1).T
                    np.fill_diagonal(corr, np.nan)
                else:
                    b.add(a.own, corr.T, n.T)
                a.add(b.own, corr, n)
        found = [np.concatenate(c) for c in zip(*(one.columns() for side in best for one in side), strict=True)] if any(best) else [np.zeros(0)] * 4
        year = np.full(len(found[0]), rows["year"][0].as_py(), dtype=np.int32)
        return pa.table({"permno": found[0], "year": year, "peer": found[1], "corr": found[2], "n": found[3]})

    pairs = placed.groupBy("year", "low", "high").applyInArrow(compare, PAIR_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("permno", "year").orderBy(F.desc("corr"), "peer"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("permno", "year", "rank", "peer", "corr", "n")


# -- jobs over a data folder ---------------------------------------------
def return_peers(spark: SparkSession, root: str, min_days: int = MIN_DAYS, k: int = PEERS, store: TableStore | None = None) -> DataFrame:
    return yearly_peers(security_days(spark, root, store, repeats=True), min_days, k)
