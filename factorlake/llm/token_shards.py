"""Token sequences in training order, as fixed-stride binary shards.

Texts become one stream of token ids per task, cut into sequences of equal length.
A keyed permutation gives every sequence its place in the training order. The order
is a function of the sequence's number, so any reader can compute it, and a run that
stopped goes on at any position without reading what came before.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.llm.tables import discard, read_table, shared_path, stored
from factorlake.llm.words import byte_blocks, mix

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Parts of a very long text. No token crosses the place between a word and white space, so encoding by part changes nothing.
PARTS = re.compile(r"(?s).{1000000}.*?\w(?=[ \t-\r])|.+")


class Encoder:
    """Byte-pair encoding of whole texts with a rank file; the first free id ends a text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.end, self._encoding = ranks, max(ranks.values()) + 1, None
        self.kind = np.dtype("<u2") if self.end < 1 << 16 else np.dtype("<u4")

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __reduce__(self):
        return Encoder, (self.ranks,)

    @property
    def encoding(self):
        if self._encoding is None:
            import tiktoken

            self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return self._encoding

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts between ``bounds``, each closed by the end token, and the index where each text's ids end."""
        ids, ends = array("H" if self.kind.itemsize == 2 else "I"), []
        for start, end in pairwise(bounds.tolist()):
            for part in PARTS.findall(data[start:end].tobytes().decode()):
                ids.extend(self.encoding.encode_ordinary(part))
            ids.append(self.end)
            ends.append(len(ids))
        return np.array(ids, dtype=self.kind), np.array(ends, dtype=np.int64)


def token_sequences(docs: DataFrame, encoder: Encoder, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of ``length`` tokens: the task and number that order them, the ids of their texts and the tokens.

    The last sequence of a task is filled up with end tokens; ``n_tokens`` leaves these out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, task, number = shared.value, TaskContext.get().partitionId(), 0
        tokens, ids, ends = np.zeros(0, code.kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal number, tokens, ids, ends
            n = -(-len(tokens) // length) if last else len(tokens) // length
            filled = np.full(n * length, code.end, code.kind)
            filled[: len(tokens)] = tokens[: n * length]
            at = np.arange(n) * length
            first, beyond = np.searchsorted(ends, at, side="right"), np.searchsorted(ends, np.minimum(at + length, len(tokens)), side="left") + 1
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(length * code.kind.itemsize), n, [None, pa.py_buffer(filled.tobytes())]).cast(pa.binary())
            out = pa.record_batch([
                pa.array(np.full(n, task, np.int32)), pa.array(number + np.arange(n)), pa.array(np.minimum(length, len(tokens) - at).astype(np.int32)),
                pa.array([ids[a:b].tolist() for a, b in zip(first, beyond, strict=True)], pa.list_(pa.int64())), packed,
            ], ["task", "number", "n_tokens", "doc_ids", "tokens"])
            number += n
            gone = np.searchsorted(ends, n * length, side="right")
            tokens, ids, ends = tokens[n * length :], ids[gone:], ends[gone:] - n * length
            return out

        for batch in batches:
            owners = batch.column(0).to_numpy(zero_copy_only=False)
            for first_row, data, bounds in byte_blocks(batch.column(1)):
                more, stops = code.encode(data, bounds)
                ends = np.concatenate([ends, stops + len(tokens)])
                ids = np.concatenate([ids, owners[first_row : first_row + len(stops)]])
                tokens = np.concatenate([tokens, more])
                yield cut(last=False)
        if len(tokens):
            yield cut(last=True)

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-1).cast("long")), text)
    return rows.mapInArrow(run, "task int, number long, n_tokens int, doc_ids array<long>, tokens binary")


def permute(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """One-to-one map of 0 .. total - 1 onto itself, chosen by ``key``.

    A Feistel network permutes the next power of four; results beyond the range go through it again.
    """
    half = np.uint64(max(1, (max(1, total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % (1 << 64)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def slot(number: Column, total: int, key: int) -> Column:
    return F.arrow_udf(lambda numbers: pa.array(permute(numbers.to_numpy(), total, key)), "long")(number)


def training_order(docs: DataFrame, encoder: Encoder, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, key: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All texts as token sequences in a keyed random order, dealt into ranges of slots.

    Returns ``shard``, ``slot`` (0 to the number of sequences - 1, each once), ``n_tokens``,
    ``doc_ids`` and ``tokens`` (little-endian ids, all of one size). Null and empty texts
    leave an end token only; a null id is listed as -1; an empty table has no sequences.
    The sequences are stored in order, one file for each shard, by one shuffle.
    """
    cut = stored(token_sequences(docs, encoder, length, doc_id, text), "sequences", "zstd")
    counts = cut.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = cut.join(F.broadcast(counts.select("task", before.alias("before"))), "task")
    placed = placed.withColumn("slot", slot(F.col("before") + F.col("number"), cut.count(), key))
    ordered = placed.select("slot", "n_tokens", "doc_ids", "tokens", F.floor(F.col("slot") / shard_sequences).alias("shard"))
    path = shared_path(docs.sparkSession, "ordered-sequences")
    ordered.repartitionByRange("shard").sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)
    discard(cut)
    return docs.sparkSession.read.schema(ordered.schema).parquet(path).select("shard", "slot", "n_tokens", "doc_ids", "tokens")


def write_shards(sequences: DataFrame, path: str) -> None:
    """Write the result of ``training_order`` as one binary file per shard, in folders ``shard=<number>``.

    Every record is the sequence's tokens and one closing byte, so record i of a shard
    starts at i times the record size; ``record_type`` describes it to NumPy. A stored
    shard is one file of one row group, which one task reads, so nothing is shuffled.
    """
    ordered = sequences.sortWithinPartitions("shard", "slot")
    ordered.select("shard", F.col("tokens").cast("string").alias("value")).write.partitionBy("shard").text(path)


def record_type(encoder: Encoder, length: int = SEQUENCE_TOKENS) -> np.dtype:
    return np.dtype([("tokens", encoder.kind, (length,)), ("close", "u1")])


def sharded(docs: DataFrame, encoder: Encoder, path: str | None = None) -> DataFrame:
    """Write all texts as shards to ``path``, by default a new shared folder, and return their sequences with their place in the training order."""
    ordered = training_order(docs, encoder)
    write_shards(ordered, path or shared_path(docs.sparkSession, "shards"))
    return ordered


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None, path: str | None = None) -> DataFrame:
    """Every document as tokens in training order, written as shards as well.

    ``ranks`` is a rank file; by default byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    return sharded(read_table(spark, folder, "documents"), default_encoder(ranks), path)


def default_encoder(ranks: str | None = None) -> Encoder:
    return Encoder.from_file(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
