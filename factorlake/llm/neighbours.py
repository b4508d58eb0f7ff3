"""Nearest neighbours by a block matrix join with bounded quantisation error.

Vectors and queries are cut into tiles. For each pair of tiles one product of 8-bit
matrices gives approximate distances. The length of what rounding removed from each
vector bounds the error, so a pair whose lower bound lies above the k-th best upper
bound cannot be among the k nearest. The pairs left are measured on the original
vectors. The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.llm.tables import read_table

TILE_ROWS = 16_384
STRIP_ROWS = 64


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, the scale of each vector and the length of its rounding error."""
    scale = np.abs(vectors).max(axis=1) / 127.0
    scale[scale == 0] = 1.0
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k nearest of ``vectors`` for each query as (query id, id, distance), ties to the smaller id."""
    ids, first = np.unique(ids, return_index=True)
    vectors = vectors[first]
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64  # sums of products stay whole numbers
    codes, scale, lost = quantise(vectors)
    length = (scale**2) * (codes.astype(np.int64) ** 2).sum(axis=1)
    right = codes.astype(exact).T
    q_codes, q_scale, q_lost = quantise(queries)
    q_length = (q_scale**2) * (q_codes.astype(np.int64) ** 2).sum(axis=1)
    out = []
    for top in range(0, len(queries), STRIP_ROWS):
        strip = slice(top, top + STRIP_ROWS)
        product = (q_codes[strip].astype(exact) @ right).astype(np.float64)
        squared = q_length[strip, None] + length - 2 * q_scale[strip, None] * scale * product
        near = np.sqrt(np.maximum(squared, 0))
        slack = q_lost[strip, None] + lost + 1e-6 * np.sqrt(q_length[strip, None] + length)
        own = query_ids[strip, None] == ids
        above = np.where(own, np.inf, near + slack)
        bound = np.partition(above, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        left = (near - slack <= bound[:, None]) & ~own
        for i in range(len(left)):
            kept = np.flatnonzero(left[i])
            distance = np.sqrt(((vectors[kept] - queries[top + i]) ** 2).sum(axis=1))
            best = heapq.nsmallest(k, zip(distance.tolist(), ids[kept].tolist(), strict=True))
            out += [(int(query_ids[top + i]), other, score) for score, other in best]
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding", tile_rows: int = TILE_ROWS) -> DataFrame:
    """The k nearest vectors of every query by Euclidean distance, without the query's own id.

    Returns query_id, rank (from 1), vec_id and score. Vectors that are null, zero or
    hold null or non-finite components take no part; only vectors of one length are
    compared. Rows that repeat an id count once. A query without any candidate has no rows.
    Both sides are dealt into tiles by a hash of the id, so equal vectors spread evenly,
    and each task sees one pair of tiles.
    """

    def tiled(df: DataFrame, tile: str) -> tuple[DataFrame, int]:
        rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector")).where(usable(F.col("vector")) & F.col("id").isNotNull())
        tiles = max(1, -(-df.count() // tile_rows))
        return rows.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(tiles)).alias(tile)), tiles

    (left, n_left), (right, n_right) = tiled(vectors, "v"), tiled(queries, "q")
    left = left.withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_right - 1).cast("long"))))
    right = right.withColumn("v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_left - 1).cast("long"))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)

    def tile(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = nearest_in_tile(*matrix(asked), *matrix(own), k) if own.num_rows and asked.num_rows else []
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ("length", "v", "q")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of each one whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
