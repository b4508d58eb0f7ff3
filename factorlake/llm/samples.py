"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.tables import training_rows


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, held_out: int = 2, parts: int = 4) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Whole texts, labels and weights of at most ``per_class`` documents of each label value.

    Rows whose id hashes to the held-out share, and rows without a label, are left out.
    The sample is the first by a hash of the id, so it is the same on every run. The weights
    restore each label's share among all labelled rows.
    """
    known = labels.where(training_rows("doc_id", parts, held_out) & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("y"))
    counts = {row["y"]: row["count"] for row in known.groupBy("y").count().collect()}
    chosen = None
    for value in sorted(counts):
        some = known.where(F.col("y") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    if chosen is None:
        return pa.array([], pa.large_string()), np.zeros(0, dtype=int), np.zeros(0)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
    y = np.array([row["y"] for row in rows], dtype=int)
    taken = {value: max(1, int((y == value).sum())) for value in counts}
    return pa.array([row["text"] for row in rows], pa.large_string()), y, np.array([counts[v] / taken[v] for v in y.tolist()])
