"""Text quality as an ordinal regression on graded ratings.

All grades share one weight per hashed text feature; ordered thresholds cut the
resulting score into grades. This cumulative-link model gives each text an expected
grade and the probability of reaching any given grade, by which texts are selected.
Features are a text's words and word pairs, the shapes of its words, and how much of
it repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.samples import labelled_texts
from factorlake.llm.tables import read_table, training_rows
from factorlake.llm.words import AS_IS, WHITE_SPACE, Block, _run_hashes, blocks, in_one_row, mix, window_hashes

STYLE_BUCKETS = 1 << 12
TEXT_BUCKETS = 1 << 20
BUCKETS = STYLE_BUCKETS + TEXT_BUCKETS
MIN_TEXTS = 5
SAMPLE_PER_GRADE = 3000
REPEAT_WORDS = 5
FIT_BYTES = 1_000_000

SHAPE = AS_IS.copy()
SHAPE[ord("0") : ord("9") + 1] = ord("9")
SHAPE[ord("A") : ord("Z") + 1] = ord("A")
SHAPE[ord("a") : ord("z") + 1] = ord("a")
SHAPE[0x80:] = ord("a")


@dataclass
class QualityModel:
    """Shared feature weights, and thresholds in ascending order: one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of each feature that is not zero.

    Every word gives the hashes of itself, of itself with the next word, of its first two and
    of its last three character classes; their shares of the text are the values. Two more features give the share of distinct
    words and the share of five-word runs that occurred before in the text, each as a
    position between fixed levels, so that it may act in steps.
    """
    rows, shapes = block.row_of_word(), SHAPE[block.data]
    n = np.bincount(rows, minlength=block.rows)
    tails = _run_hashes(shapes.astype(np.uint64), np.maximum(block.starts, block.ends - 3), block.ends)
    heads = _run_hashes(shapes.astype(np.uint64), block.starts, np.minimum(block.ends, block.starts + 2)) ^ np.uint64(1)
    pairs, paired = window_hashes(block.hashes, 2), in_one_row(block, 2)
    style = np.concatenate([tails, heads]) % np.uint64(STYLE_BUCKETS - 64)
    text = np.concatenate([block.hashes, pairs[paired]]) % np.uint64(TEXT_BUCKETS) + np.uint64(STYLE_BUCKETS)
    owners = np.concatenate([rows, rows, rows, rows[: len(pairs)][paired]])
    key, count = np.unique(owners * BUCKETS + np.concatenate([style, text]).astype(np.int64), return_counts=True)
    some = np.flatnonzero(n)
    out = [(key // BUCKETS, key % BUCKETS, count / n[key // BUCKETS])]
    runs = window_hashes(block.hashes, REPEAT_WORDS)
    inside = rows[: len(runs)] == rows[len(rows) - len(runs) :]
    for k, (owner, values) in enumerate(((rows, block.hashes), (rows[: len(runs)][inside], runs[inside]))):
        total = np.bincount(owner, minlength=block.rows)
        _, first = np.unique(values ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
        distinct = np.bincount(owner[first], minlength=block.rows)
        repeated = 1 - distinct[some] / np.maximum(1, total[some])
        level = STYLE_BUCKETS - 64 + 32 * k + np.minimum(30, (repeated * 30).astype(np.int64))
        out.append((some, level, np.ones(len(some))))
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(texts: pa.Array, grades: np.ndarray, weights: np.ndarray, epochs: int = 400, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Maximum likelihood for P(grade > k) = logistic(score - threshold k), with weight decay.

    Any set of integer grades will do; with fewer than two there is nothing to tell apart.
    Words and pairs in fewer than ``MIN_TEXTS`` of the texts get no weight, as it would only
    learn these texts by heart.
    """
    values, y = np.unique(grades, return_inverse=True)
    if len(values) < 2:
        return QualityModel(np.zeros(BUCKETS), np.zeros(0), values if len(values) else np.zeros(1, dtype=int))
    found, texts_with = [], np.zeros(BUCKETS, dtype=np.int64)
    for b in blocks(texts, block_bytes=FIT_BYTES):  # small steps and numbers: rare words are most of what is found
        r, k, v = features(b)
        texts_with += np.bincount(k, minlength=BUCKETS)
        found.append(((r + b.first_row).astype(np.int32), k.astype(np.int32), v))
    common = (np.arange(BUCKETS) < STYLE_BUCKETS) | (texts_with >= MIN_TEXTS)
    for i, part in enumerate(found):
        kept = common[part[1]]
        found[i] = tuple(column[kept] for column in part)
    row, bucket, value = (np.concatenate(part) for part in zip(*found, strict=True))
    del found
    row = row.astype(np.int64)
    used, bucket = np.unique(bucket, return_inverse=True)
    weight = weights / weights.sum()
    above = np.array([(weight * (y > k)).sum() for k in range(len(values) - 1)])
    cuts = -np.log(above / (1 - above))
    w = np.zeros(len(used))
    first, gaps = cuts[0], np.log(np.maximum(np.diff(cuts), 1e-3))
    state = [np.zeros((2, len(used))), np.zeros((2, len(cuts)))]
    for epoch in range(1, epochs + 1):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        score = np.bincount(row, w[bucket] * value, len(y))
        upper = np.where(y > 0, _sigmoid(score - cuts[np.maximum(y - 1, 0)]), 1.0)
        lower = np.where(y < len(cuts), _sigmoid(score - cuts[np.minimum(y, len(cuts) - 1)]), 0.0)
        chance = np.maximum(upper - lower, 1e-12)
        up, low = weight * upper * (1 - upper) / chance, weight * lower * (1 - lower) / chance
        on_cut = np.bincount(np.maximum(y - 1, 0), up * (y > 0), len(cuts)) - np.bincount(np.minimum(y, len(cuts) - 1), low * (y < len(cuts)), len(cuts))
        on_gap = np.cumsum(on_cut[::-1])[::-1]
        steps = (np.bincount(bucket, (low - up)[row] * value, len(used)) + decay * w, np.concatenate([on_gap[:1], on_gap[1:] * np.exp(gaps)]))
        moves = []
        for (m, v), grad in zip(state, steps, strict=True):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            moves.append(rate * (m / (1 - 0.9**epoch)) / (np.sqrt(v / (1 - 0.999**epoch)) + 1e-8))
        w -= moves[0]
        first, gaps = first - moves[1][0], gaps - moves[1][1:]
    shared = np.zeros(BUCKETS)
    shared[used] = w
    return QualityModel(shared, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]), values)


def tail_probabilities(block: Block, model: QualityModel) -> np.ndarray:
    """For each row the probability of exceeding each grade but the last."""
    row, bucket, value = features(block)
    score = np.bincount(row, model.weights[bucket] * value, block.rows)
    return _sigmoid(score[:, None] - model.thresholds)


def quality(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """Struct of ``expected_grade`` and ``p_above``, the probabilities of exceeding each grade but the last.

    Texts without words, null ones included, get the lowest grade.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        fitted, expected, above = shared.value, [], []
        for block in blocks(texts):
            p = tail_probabilities(block, fitted)
            p[np.diff(block.offsets) == 0] = 0.0
            expected += (fitted.grades[0] + p @ np.diff(fitted.grades)).tolist()
            above += p.tolist()
        return pa.StructArray.from_arrays([pa.array(expected, pa.float64()), pa.array(above, pa.list_(pa.float64()))], ["expected_grade", "p_above"])

    return F.arrow_udf(run, "struct<expected_grade:double,p_above:array<double>>")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_grade: int = SAMPLE_PER_GRADE) -> QualityModel:
    """Model from at most ``per_grade`` labelled documents of each grade outside the held-out quarter."""
    return fit(*labelled_texts(docs, labels, label, per_grade))


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", above: int = 0, least: float = 0.5) -> DataFrame:
    """Documents whose probability of exceeding the grade number ``above`` is at least ``least``, with all columns.

    A model that knows a single grade rejects nothing.
    """
    if len(model.thresholds) <= above:
        return docs
    return docs.where(quality(F.col(text), model, docs.sparkSession)["p_above"][above] >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, its probability of a grade above the lowest, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    rated = docs.select("doc_id", (~training_rows("doc_id", 4, 2)).alias("held_out"), quality(F.col("text"), model, spark).alias("q"))
    p_good = F.coalesce(F.try_element_at("q.p_above", F.lit(1)), F.lit(1.0))
    return rated.select("doc_id", "held_out", "q.expected_grade", p_good.alias("p_good"), (p_good >= 0.5).alias("kept"))
