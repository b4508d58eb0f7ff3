"""Toxicity of whole texts from subword embeddings.

A word is the mean of the vectors of its character n-grams, so a misspelt or
inflected insult shares most of its vector with the known form. A passage of a few
words is the mean of its words and goes through a linear softmax. A text is as toxic
as its most toxic passage, which keeps one insult visible in a very long text.
Vectors and softmax are trained together with NumPy on a bounded labelled sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.samples import labelled_texts
from factorlake.llm.tables import read_table, training_rows
from factorlake.llm.words import LOWER, NOT_ALPHANUMERIC, Block, _run_hashes, blocks

BUCKETS = 1 << 18
GRAMS = (3, 4, 5, 6)
PASSAGE_WORDS = 6
SAMPLE_PER_CLASS = 2500
STEP_WORDS = 20_000


@dataclass
class ToxicityModel:
    """Per bucket its vector's part in the toxic logit; a bias; the scale and offset that turn logits into log odds."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    offset: float = 0.0


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word, marked at both ends, and the index where each word's begin."""
    lengths = ends - starts + 2
    begins = np.cumsum(lengths) - lengths
    marked = np.full(int(lengths.sum()), ord("<"), dtype=np.uint64)
    inner = np.arange(len(marked)) - np.repeat(begins, lengths)
    word = np.repeat(np.arange(len(starts)), lengths)
    letters = (inner > 0) & (inner <= (ends - starts)[word])
    marked[letters] = data[(starts[word] + inner - 1)[letters]]
    marked[begins + lengths - 1] = ord(">")
    stops = begins + lengths
    found = [(np.arange(len(starts)), _run_hashes(marked + np.uint64(1), begins, stops))]
    for n in GRAMS:
        at = np.flatnonzero(np.arange(len(marked)) + n <= stops[word])
        found.append((word[at], _run_hashes(marked + np.uint64(1), at, at + n)))
    words, hashes = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(words, kind="stable")
    return (hashes[order] % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(words[order], np.arange(len(starts) + 1))


def _many_subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``subwords`` of a long list, in steps that bound the memory: buckets and the number per word."""
    buckets, counts = [], []
    for top in range(0, len(words), STEP_WORDS):
        some = words[top : top + STEP_WORDS]
        ends = np.cumsum([len(word) for word in some])
        found, begins = subwords(np.frombuffer(b"".join(some), dtype=np.uint8), ends - [len(word) for word in some], ends)
        buckets.append(found.astype(np.int32))
        counts.append(np.diff(begins))
    return np.concatenate(buckets), np.concatenate(counts)


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of ``values[begins[i]:begins[i + 1]]`` for runs that are not empty."""
    return np.add.reduceat(values, begins[:-1]) if len(begins) > 1 else np.zeros(0)


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Index of each passage's first word, with the end appended, and each passage's row."""
    rows = block.row_of_word()
    place = np.arange(len(rows)) - block.offsets[rows]
    first = np.flatnonzero(place % PASSAGE_WORDS == 0)
    return np.append(first, len(rows)), rows[first]


def row_logits(block: Block, model: ToxicityModel) -> np.ndarray:
    """Logit of each row's most toxic passage; the bias alone for a row without words."""
    out = np.full(block.rows, model.bias)
    if len(block.hashes):
        _, first, inverse = np.unique(block.hashes, return_index=True, return_inverse=True)
        buckets, begins = subwords(block.data, block.starts[first], block.ends[first])
        words = _sums(model.weights[buckets], begins) / np.diff(begins)
        bounds, rows = passages(block)
        scores = _sums(words[inverse], bounds) / np.diff(bounds) + model.bias
        out[np.unique(rows)] = -np.inf
        np.maximum.at(out, rows, scores)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, size: int = 8, epochs: int = 60, warm_up: int = 15, rate: float = 0.05, decay: float = 1e-6, seed: int = 0) -> ToxicityModel:
    """Train on texts labelled 0 or 1.

    At first every passage carries its text's label. After ``warm_up`` epochs only the
    most toxic passage of a text does, since the rest of a toxic text is usually harmless.
    A fifth of the texts is kept back to turn logits into probabilities.
    """
    model = ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), -2.0)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(model.weights, -5.0 if not labels.any() else 5.0)
    parts = list(blocks(texts, NOT_ALPHANUMERIC, LOWER, block_bytes=1_000_000))
    hashes = np.concatenate([b.hashes for b in parts])
    if not len(hashes):  # no words to learn from: every text gets the share of toxic ones
        return ToxicityModel(model.weights, float(np.log(labels.mean() / (1 - labels.mean()))))
    unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    tops = np.cumsum([0] + [len(b.hashes) for b in parts])
    home = np.searchsorted(tops, first, side="right") - 1
    chosen = [parts[k].word(i - tops[k]) for k, i in zip(home.tolist(), first.tolist(), strict=True)]
    buckets, grams = _many_subwords(chosen)
    begins = np.concatenate([[0], np.cumsum(grams)])
    steps = [(a, min(a + STEP_WORDS, len(grams))) for a in range(0, len(grams), STEP_WORDS)]
    bounds, rows, seen = [], [], 0
    for b in parts:
        edge, row = passages(b)
        bounds.append(edge[:-1] + seen)
        rows.append(row + b.first_row)
        seen += len(b.hashes)
    bound, row = np.append(np.concatenate(bounds), seen), np.concatenate(rows)
    length = np.diff(bound)
    fitted = np.arange(len(labels)) % 5 != 0
    count = np.maximum(1, np.bincount(row, minlength=len(labels)))
    rng = np.random.default_rng(seed)
    vectors, out, bias = rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 1, size), -2.0
    moments = [np.zeros_like(vectors), np.zeros_like(vectors), np.zeros(size), np.zeros(size)]
    balance = np.where(labels == 1, len(labels) / 2 / max(1, labels.sum()), len(labels) / 2 / max(1, (labels == 0).sum())) * fitted
    row_starts = np.flatnonzero(np.diff(row, prepend=-1))
    for epoch in range(1, epochs + 1):
        table = vectors @ out
        word = np.concatenate([_sums(table[buckets[begins[a] : begins[b]]], begins[a : b + 1] - begins[a]) for a, b in steps]) / grams
        logit = _sums(word[inverse], bound) / length + bias
        if epoch <= warm_up:
            weight = (balance / count)[row]
        else:
            top = np.maximum.reduceat(logit, row_starts)
            is_top = logit == np.repeat(top, np.diff(np.append(row_starts, len(row))))
            weight = np.where(is_top, balance[row], np.where(labels[row] == 0, (balance / count)[row], 0))
        slope = weight * (_sigmoid(logit) - labels[row]) / len(labels)
        on_word = np.bincount(inverse, np.repeat(slope / length, length), len(unique))
        on_bucket = np.zeros(BUCKETS)
        for a, b in steps:
            on_bucket += np.bincount(buckets[begins[a] : begins[b]], np.repeat(on_word[a:b] / grams[a:b], grams[a:b]), BUCKETS)
        bias -= rate * slope.sum() * 10
        for k, (value, grad) in enumerate(((vectors, np.outer(on_bucket, out)), (out, on_bucket @ vectors))):
            grad = grad + decay * value
            m, v = moments[2 * k], moments[2 * k + 1]
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            value -= rate * (m / (1 - 0.9**epoch)) / (np.sqrt(v / (1 - 0.999**epoch)) + 1e-8)
    model = ToxicityModel((vectors @ out).astype(np.float32), bias)
    back = ~fitted
    score = np.concatenate([row_logits(b, model) for b in parts])[back]
    model.scale, model.offset = _log_odds(score, labels[back], weights[back])
    return model


def _log_odds(score: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one score, by damped Newton steps."""
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    centre, spread = score.mean(), score.std() or 1.0
    x = np.stack([(score - centre) / spread, np.ones(len(score))], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ beta)
        grad = x.T @ (weights * (labels - p)) - np.array([0.1, 0.0]) * beta
        beta += np.clip(np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-3]), grad), -1, 1)
    slope = max(beta[0], 1e-3) / spread
    return float(slope), float(beta[1] - slope * centre)


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Probability from 0 to 1 that a text is toxic. Null and empty texts score as texts without any sign of it."""
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        logits = [row_logits(b, fitted) for b in blocks(texts, NOT_ALPHANUMERIC, LOWER)]
        return pa.array(_sigmoid(np.concatenate(logits) * fitted.scale + fitted.offset) if logits else [], pa.float64())

    return F.arrow_udf(run, "double")(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Model from at most ``per_class`` toxic and as many other labelled documents outside the held-out quarter."""
    return fit(*labelled_texts(docs, labels, "toxic", per_class))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; 0.3 and more is predicted toxic. A quarter of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", (~training_rows("doc_id", 4, 2)).alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
