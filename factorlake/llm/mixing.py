"""Mixing sources to target sizes by balanced sampling.

A document is expected to appear ``target / source size`` times. The whole part of
that number is taken as copies; the fractional part is an inclusion probability,
settled by the cube method: probabilities move along directions that leave both the
number of documents and the number of words unchanged, until they reach 0 or 1.
The method runs in blocks of a source. Each block leaves at most two documents
open; these form the next, much smaller population.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlake.llm.tables import read_table, stored

BLOCK_DOCS = 2_000


@F.pandas_udf(T.LongType())
def count_words(texts: pd.Series) -> pd.Series:
    """Number of words between ASCII white space; a null text has none."""
    return texts.map(lambda text: len(text.encode().split()) if text is not None else 0).astype("int64")


def source_targets(totals: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size), one per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all sizes. No target exceeds ``most`` times its source's size;
    what is cut off goes to the others by weight. Sources fill up in the order of
    size to weight, so the level at which the rest stop follows from running sums.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * most
    fill_order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill_order.rowsBetween(Window.unboundedPreceding, -1), fill_order.rowsBetween(0, Window.unboundedFollowing)
    rows = totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))).withColumn("limit", limit)
    budget = F.sum("source_size").over(Window.partitionBy()) * min(share, most)
    rows = rows.withColumn("level", (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    full = F.col("limit") <= F.col("weight") * F.col("level")
    level = F.max(F.when(~full, F.col("level"))).over(Window.partitionBy())
    return rows.select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit"))).alias("target"))


def settle(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool = False) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and their size-weighted sum.

    At most two stay between 0 and 1; with ``land`` these are settled too, so that the
    size-weighted sum changes least.
    """
    chance = chance.astype(float).copy()
    eps = 1e-9
    waiting = [int(i) for i in rng.permutation(len(chance)) if eps < chance[i] < 1 - eps]
    active: list[int] = []
    while True:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        if len(active) == 3:
            a, b, c = (float(size[i]) for i in active)
            move = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        else:
            break
        ahead = min(((1 - chance[i]) if m > 0 else chance[i]) / abs(m) for i, m in zip(active, move, strict=True) if m)
        back = min((chance[i] if m > 0 else (1 - chance[i])) / abs(m) for i, m in zip(active, move, strict=True) if m)
        way = ahead if rng.random() * (ahead + back) < back else -back
        for i, m in zip(active, move, strict=True):
            chance[i] += way * m
        active = [i for i in active if eps < chance[i] < 1 - eps]
    if land and active:
        open_size = size[active].astype(float)
        ends = list(product((0.0, 1.0), repeat=len(active)))
        chance[active] = min(ends, key=lambda end: abs((end - chance[active]) @ open_size))
    settled = np.round(chance)
    return np.where(np.abs(chance - settled) <= eps, settled, chance)


def balanced_sample(units: DataFrame, seed: int = 0, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Settle ``chance`` of rows (doc_id, source, size, chance) to 0 or 1 within each source.

    A source is cut into blocks of about ``block_docs`` rows by a hash of the id, so a
    source with most of the rows spreads over many tasks. Equal input gives equal output.
    """
    schema = units.schema

    def flight(land: bool):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc_id", "size"]).reset_index(drop=True)
            rng = np.random.default_rng([seed, crc32(repr(key).encode()), int(land)])
            rows["chance"] = settle(rows["chance"].to_numpy(), rows["size"].to_numpy(), rng, land)
            return rows[schema.names]

        return run

    decided, level = [], 0
    while True:
        largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-largest // block_docs)
        last = blocks <= 1
        block = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(max(1, blocks)))
        units = stored(units.groupBy("source", block.alias("block")).applyInPandas(flight(last), schema), "balanced")
        if last:
            decided.append(units)
            break
        decided.append(units.where(F.col("chance").isin(0.0, 1.0)))
        units, level = units.where(~F.col("chance").isin(0.0, 1.0)), level + 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target size.

    Returns the id, ``size`` in words, ``source_size``, ``target`` and ``copies``. A null
    source is a source of its own; texts without words have size 0 and change no total;
    an empty table gives an empty result. Ids are expected to be unique; rows that share
    one are decided separately. The columns in ``keep`` stay with their row.
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), *keep), "sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    expected = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    times = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    expected = expected.withColumn("whole", F.floor(times)).withColumn("chance", times - F.floor(times))
    settled = balanced_sample(expected.select("doc_id", "source", "size", "chance", "whole", "source_size", "target", *keep), seed)
    return settled.select(
        F.col("doc_id").alias(doc_id), "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"), *keep
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from every document, sources weighing 3, 1, 2 in turn."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
