"""Benchmark passages in training texts, found with suffix arrays.

Every task builds suffix arrays over the documents it reads and looks up every
suffix of the benchmark by binary search. Suffixes are compared word by word up to
the window length. A suffix that starts with too few benchmark words to hold any
window cannot match and stays out of the array, which keeps the arrays small.
Documents never leave their task, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.tables import read_table
from factorlake.llm.words import LOWER, NOT_ALPHANUMERIC, Block, blocks

WINDOW_WORDS = 10
ITEM_BYTES = 16_000_000

MATCHES = "struct<n_words:long,hits:array<struct<start:int,end:int>>,items:array<string>>"


@dataclass
class Suffixes:
    """The distinct suffixes of a set of items, cut to the window length.

    ``vocabulary`` holds the sorted word hashes, ``keys`` each suffix as big-endian
    word numbers from 1, ``lengths`` its words, and ``owners[i]`` the items it occurs in.
    """

    window: int
    vocabulary: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]


def _codes(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Number of each word in the vocabulary, from 1; 0 for other words."""
    if not len(vocabulary):
        return np.zeros(len(hashes), dtype=">u4")
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0).astype(">u4")


def _keys(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """Up to ``window`` word numbers from each start on, padded with zeros, as byte strings that sort alike."""
    steps = np.arange(window)
    inside = steps < lengths[:, None]
    at = np.where(inside, starts[:, None] + steps, 0)
    return np.ascontiguousarray(np.where(inside, codes[at], 0).astype(">u4")).view(f"S{4 * window}").ravel()


def item_suffixes(ids: list, texts: list, window: int) -> Suffixes:
    """Windows of all items: every run of ``window`` words, or the whole item if it has fewer."""
    found = [(b, i) for b in blocks(pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC, LOWER) for i in range(b.rows)]
    vocabulary = np.unique(np.concatenate([b.hashes for b in {id(b): b for b, _ in found}.values()] or [np.zeros(0, np.uint64)]))
    owners: dict[bytes, set[str]] = {}
    lengths: dict[bytes, int] = {}
    for block, row in found:
        first, last = block.offsets[row], block.offsets[row + 1]
        if first == last:
            continue
        size = min(window, last - first)
        starts = np.arange(0, last - first - size + 1)
        item = ids[block.first_row + row]
        for key in _keys(_codes(block.hashes[first:last], vocabulary), starts, np.full(len(starts), size), window).tolist():
            owners.setdefault(key, set()).update([] if item is None else [str(item)])
            lengths[key] = size
    keys = sorted(owners)
    return Suffixes(window, vocabulary, np.array(keys, dtype=f"S{4 * window}"), np.array([lengths[k] for k in keys], dtype=np.int64), [sorted(owners[k]) for k in keys])


def search(block: Block, suffixes: Suffixes) -> tuple[np.ndarray, list[set[str]]]:
    """Which words of the block lie in a window of the benchmark, and each row's items."""
    n, items = len(block.hashes), [set() for _ in range(block.rows)]
    hit = np.zeros(n + 1, dtype=np.int64)
    if not n or not len(suffixes.keys):
        return hit[:n] > 0, items
    codes = _codes(block.hashes, suffixes.vocabulary)
    rows, unknown = block.row_of_word(), np.flatnonzero(codes == 0)
    next_unknown = np.append(unknown, n)[np.searchsorted(unknown, np.arange(n))]
    known = np.minimum(next_unknown, block.offsets[1:][rows]) - np.arange(n)
    starts = np.flatnonzero(known >= suffixes.lengths.min())
    if not len(starts):
        return hit[:n] > 0, items
    keys = _keys(codes, starts, known[starts], suffixes.window)
    order = np.argsort(keys, kind="stable")
    array, ordered = starts[order], keys[order]
    width = 4 * suffixes.window
    beyond = np.array([k.ljust(4 * size, b"\0").ljust(width, b"\xff") for k, size in zip(suffixes.keys.tolist(), suffixes.lengths.tolist(), strict=True)], dtype=f"S{width}")
    low, high = np.searchsorted(ordered, suffixes.keys, side="left"), np.searchsorted(ordered, beyond, side="right")
    for k in np.flatnonzero(high > low):
        places = array[low[k] : high[k]]
        hit[places] += 1
        np.subtract.at(hit, places + suffixes.lengths[k], 1)
        for row in np.unique(rows[places]):
            items[row].update(suffixes.owners[k])
    return np.cumsum(hit)[:n] > 0, items


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def benchmark_matches(text: Column, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS, item_bytes: int = ITEM_BYTES) -> Column:
    """What the benchmark shares with a text, as a column that can be selected or filtered.

    The struct holds ``n_words``, ``hits`` (maximal stretches of words inside any
    occurrence of a benchmark window, end exclusive) and ``items`` (sorted ids).
    Words are runs of letters, digits and non-ASCII characters; A-Z count as lower
    case. Null texts have no words. Items without an id count as hits but are not
    listed. The benchmark is sent to the tasks in parts of about ``item_bytes`` of
    text, each searched in turn, so its size is not limited by any machine's memory.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes
    found = F.lit(None).cast(MATCHES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        shared = benchmark.sparkSession.sparkContext.broadcast(item_suffixes([r["id"] for r in rows], [r["text"] for r in rows], window))
        found = _search_part(shared)(text, found)
    return found


def _search_part(shared):
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        out, earlier = [], before.to_pylist()
        for block in blocks(texts, NOT_ALPHANUMERIC, LOWER):
            hit, items = search(block, shared.value)
            for row in range(block.rows):
                own, last = hit[block.offsets[row] : block.offsets[row + 1]].copy(), earlier[block.first_row + row]
                for span in last["hits"] if last else ():
                    own[span["start"] : span["end"]] = True
                out.append({"n_words": len(own), "hits": _spans(own), "items": sorted(items[row].union(last["items"] if last else ()))})
        return pa.array(out, _ARROW)

    return F.arrow_udf(run, MATCHES)


_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    return docs.where(F.size(benchmark_matches(F.col(text), benchmark, window=window)["hits"]) == 0)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document: words hit, items found and whether it is contaminated."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", benchmark_matches(F.col("text"), read_table(spark, folder, "benchmark")).alias("found"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.array_max(F.transform("found.hits", lambda s: s["end"] - s["start"])).alias("longest_match"),
    )
