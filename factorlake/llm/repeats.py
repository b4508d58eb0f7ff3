"""Passages that repeat across documents, found by hashes of all runs of ``window`` words.

No suffix tree is built. Its nodes at depth ``window`` are the distinct runs of that many
words, and a 64-bit hash of a run stands for its node; longer repeats are covered by
overlapping runs. Documents are dealt into ranges of ids. Each range sorts its nodes and sends them out by prefix, in
packed slices that fit into memory; each slice answers which nodes an earlier range
holds as well. A range then removes every word that lies under such a node, or under
one of an earlier document of its own.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.tables import read_table
from factorlake.llm.words import blocks, in_one_row, window_hashes

WINDOW_WORDS = 13
RANGE_BYTES = 12_000_000


class _Range:
    """Suffixes of a range's documents in the order of their ids; ``nodes`` are sorted and distinct."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        starts, hashes, n, seen = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [], 0
        for block in blocks(self.rows["text"].combine_chunks()):
            inside = in_one_row(block, window)
            starts.append(np.flatnonzero(inside) + seen)
            hashes.append(window_hashes(block.hashes, window)[inside])
            n.append(np.diff(block.offsets))
            seen += len(block.hashes)
        self.starts, self.words = np.concatenate(starts), seen
        self.offsets = np.concatenate([[0], np.cumsum(np.concatenate(n))]) if n else np.zeros(1, np.int64)
        self.nodes, self.first, self.node = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)

    def covered(self, known: np.ndarray, window: int) -> np.ndarray:
        """Words under a node that is ``known`` from before, or that an earlier document here has."""
        ids = self.rows["id"].to_numpy()
        owner = ids[np.searchsorted(self.offsets, self.starts, side="right") - 1]
        again = known[self.node] | (owner[self.first][self.node] < owner) if len(self.starts) else np.zeros(0, bool)
        edges = np.zeros(self.words + 1, dtype=np.int64)
        edges[self.starts[again]] += 1
        np.subtract.at(edges, self.starts[again] + window, 1)
        return np.cumsum(edges)[: self.words] > 0


def _slices(nodes: np.ndarray, bits: int) -> np.ndarray:
    """Where each slice of the sorted nodes begins, by their leading bits."""
    return np.searchsorted(nodes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Texts without the passages that an earlier document has already.

    Every word inside a run of ``window`` words that also occurs in a document with a smaller
    id is removed; repeats inside one document stay. Returns the id, ``n_words``,
    ``n_removed`` and the kept words joined by single spaces. Null texts have no words. Ids
    are whole numbers; rows without one are left out, and rows that share one count as one document.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    size, count = source.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    ranges = max(1, -(-(size or 0) // range_bytes))
    bits = max(1, int(ranges).bit_length())
    borders = np.array(sorted(set(source.approxQuantile("id", [k / ranges for k in range(1, ranges)], 1 / (8 * ranges)))) if count and ranges > 1 else [], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(borders)
    place = F.arrow_udf(lambda ids: pa.array(np.searchsorted(shared.value, ids.to_numpy(), side="right")), "long")
    placed = source.withColumn("range", place("id"))

    def send(rows: pa.Table) -> pa.Table:
        nodes = _Range(rows, window).nodes
        begins = _slices(nodes, bits)
        some = np.flatnonzero(np.diff(begins))
        packed = [nodes[begins[k] : begins[k + 1]].astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes() for k in some]
        return pa.table({"range": pa.array([rows["range"][0].as_py()] * len(some), pa.int64()), "slice": pa.array(some, pa.int64()), "nodes": pa.array(packed, pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("range")
        parts = [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64) for b in rows["nodes"].to_pylist()]
        nodes = np.concatenate(parts)
        known = np.ones(len(nodes), dtype=bool)
        known[np.unique(nodes, return_index=True)[1]] = False
        ends = np.cumsum([len(p) for p in parts])
        flags = [np.packbits(part).tobytes() for part in np.split(known, ends[:-1])]
        return pa.table({"range": rows["range"], "slice": rows["slice"], "known": pa.array(flags, pa.binary())})

    def clean(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
        own = _Range(rows, window)
        begins, known = _slices(own.nodes, bits), np.zeros(len(own.nodes), dtype=bool)
        for k, flags in zip(answers["slice"].to_pylist(), answers["known"].to_pylist(), strict=True):
            known[begins[k] : begins[k + 1]] = np.unpackbits(np.frombuffer(flags, np.uint8), count=begins[k + 1] - begins[k]).astype(bool)
        keep = ~own.covered(known, window)
        kept = [b" ".join(compress(t.encode().split(), keep[a:b].tolist())) for t, a, b in zip(own.rows["text"].to_pylist(), own.offsets[:-1], own.offsets[1:], strict=True)]
        n = np.diff(own.offsets)
        removed = n - np.diff(np.concatenate([[0], np.cumsum(keep)])[own.offsets])
        return pa.table({"id": own.rows["id"], "n_words": pa.array(n), "n_removed": pa.array(removed), "text": pa.array(kept, pa.binary()).cast(pa.string())})

    sent = placed.groupBy("range").applyInArrow(send, "range long, slice long, nodes binary")
    answers = sent.groupBy("slice").applyInArrow(answer, "range long, slice long, known binary")
    cleaned = placed.groupBy("range").cogroup(answers.groupBy("range")).applyInArrow(clean, "id long, n_words long, n_removed long, text string")
    return cleaned.select(F.col("id").alias(doc_id), "n_words", "n_removed", F.col("text").alias(text))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat an earlier document's passages, and a digest of what is kept."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
