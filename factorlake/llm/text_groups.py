"""Groups of texts that use letters alike, such as texts of one language.

A group is a distribution over byte values. Groups start from a few texts and are
then estimated from all of them; a text belongs to the group that makes its bytes likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.words import LOWER, byte_blocks

START_TEXTS = 2000
LONG_TEXT = 10_000  # bytes from which a text's length no longer makes it a better start


def byte_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Uses of each byte value in each text of a block."""
    rows = len(bounds) - 1
    return np.bincount(np.repeat(np.arange(rows) * 256, np.diff(bounds)) + data, minlength=rows * 256).reshape(rows, 256)


def group_of(counts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Likeliest group of each row of byte counts; ``groups`` holds log probabilities, one group a row."""
    return np.argmax(counts @ groups.T, axis=1)


def _estimate(sums: np.ndarray) -> np.ndarray:
    sums = sums + 0.5
    return np.log(sums / sums.sum(axis=1, keepdims=True))


def _start(counts: np.ndarray, n_groups: int, rounds: int = 8) -> np.ndarray:
    """Groups of a few texts: each starts from the text that the groups before describe worst."""
    share = counts.sum(axis=0) + 1.0
    rates = counts + 200 * share / share.sum()
    rates /= rates.sum(axis=1, keepdims=True)
    weight = np.minimum(counts.sum(axis=1), LONG_TEXT)
    seeds = [int(np.argmax(weight))]
    gaps = np.full(len(counts), np.inf)
    for _ in range(n_groups - 1):
        gaps = np.minimum(gaps, weight * (rates * np.log(rates / rates[seeds[-1]])).sum(axis=1))
        seeds.append(int(np.argmax(gaps)))
    groups = np.log(rates[seeds])
    for _ in range(rounds):
        own = group_of(counts, groups)
        groups = _estimate(np.array([counts[own == k].sum(axis=0) for k in range(n_groups)]))
    return groups


def fit_groups(texts: DataFrame, n_texts: int, n_groups: int, rounds: int = 2) -> np.ndarray:
    """Log probabilities of the byte values in each group, from a table of ``n_texts`` rows with the one column ``text``.

    About ``START_TEXTS`` texts, picked by their hash, give the start; every round then goes over all texts.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in byte_blocks(batch.column(0)):
                yield pa.record_batch([pa.array([c.tobytes() for c in byte_counts(LOWER[data], bounds)], pa.binary())], ["counts"])

    # copies of a text share its hash, so about START_TEXTS different texts remain at most
    few = texts.where(F.pmod(F.xxhash64("text"), F.lit(max(1, n_texts // START_TEXTS))) == 0)
    found = few.mapInArrow(each, "counts binary").distinct().collect()
    if not found:
        return np.full((n_groups, 256), -np.log(256))
    groups = _start(np.array(sorted(np.frombuffer(row["counts"], dtype=np.int64).tolist() for row in found)), n_groups)
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], groups=groups) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_groups, 256), dtype=np.int64)
            for batch in batches:
                for _, data, bounds in byte_blocks(batch.column(0)):
                    counts = byte_counts(LOWER[data], bounds)
                    np.add.at(sums, group_of(counts, groups), counts)
            place = np.flatnonzero(sums)
            yield pa.record_batch([pa.array(place), pa.array(sums.ravel()[place])], ["place", "n"])

        sums = np.zeros(n_groups * 256)
        for row in texts.mapInArrow(add_up, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
            sums[row["place"]] = row["n"]
        groups = _estimate(sums.reshape(n_groups, 256))
    return groups
