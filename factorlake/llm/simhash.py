"""Near-duplicate texts by SimHash fingerprints and a pigeonring join.

The 64 bits of a fingerprint form a ring of ``bits + 1`` segments. If two
fingerprints differ in at most ``bits`` bits, some segment starts a chain whose
first k segments differ in at most k - 1 bits, for every k up to the whole ring. So
that segment is equal and the next one differs in one bit at most. Fingerprints
meet under a key of these two segments, and longer chains drop most of those pairs
before all bits are compared.

Equal fingerprints are one. Pairs are never listed: each task returns a spanning
forest of what it found, and fingerprints linked already are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from factorlake.llm.components import components
from factorlake.llm.tables import join_uneven, read_table, stored
from factorlake.llm.words import LOWER, WHITE_SPACE, Block, blocks, mix

SEED = 42
RUN_SHINGLES = 500_000
GROUP_ROWS = 1_000_000
TILE_PRINTS = 10_000


def joined_words(block: Block) -> tuple[bytes, np.ndarray]:
    """The block's words with one space after each, and where each word begins."""
    lengths = block.ends - block.starts
    begins = np.cumsum(lengths + 1) - lengths - 1
    line = np.full(int(lengths.sum()) + len(lengths), ord(" "), dtype=np.uint8)
    byte = np.arange(int(lengths.sum())) + np.repeat(block.starts - np.cumsum(lengths) + lengths, lengths)
    line[byte + np.repeat(begins - block.starts, lengths)] = block.data[byte]
    return line.tobytes(), np.append(begins, len(line))


def block_fingerprints(block: Block, size: int) -> np.ndarray:
    """One 64-bit fingerprint per row: the bits set in more than half of the hashes of its shingles."""
    line, begins = joined_words(block)
    row = block.row_of_word()
    n = np.diff(block.offsets)
    first = np.flatnonzero(np.arange(len(row)) - block.offsets[row] <= np.maximum(n[row] - size, 0))
    after = np.minimum(first + size, block.offsets[row[first] + 1])
    starts, ends, row = begins[first], begins[after] - 1, row[first]
    ones = np.zeros((block.rows, 64), dtype=np.int64)
    for top in range(0, len(row), RUN_SHINGLES):
        run = slice(top, top + RUN_SHINGLES)
        hashes = (xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[run].tolist(), ends[run].tolist(), strict=True))
        codes = np.fromiter(hashes, dtype="<u8", count=len(row[run]))
        owners, at = np.unique(row[run], return_index=True)
        ones[owners] += np.add.reduceat(np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), at, axis=0, dtype=np.int64)
    most = 2 * ones > np.bincount(row, minlength=block.rows)[:, None]
    return np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint) of every row; a text without words, null included, has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), WHITE_SPACE, LOWER):
                prints = block_fingerprints(block, shingle_words).view(np.int64)
                yield pa.record_batch([batch.column(0).slice(block.first_row, block.rows), pa.array(prints)], ["id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, "id long, fingerprint long")


class Ring:
    """Chains of consecutive segments of a fingerprint, for links of up to ``bits`` differing bits."""

    def __init__(self, bits: int):
        edges = np.rint(np.linspace(0, 64, bits + 2)).astype(int)
        self.segments = [sum(1 << b for b in range(low, high)) for low, high in zip(edges[:-1], edges[1:], strict=True)]
        around = self.segments * 2
        chains = [[sum(around[at : at + length]) for at in range(bits + 1)] for length in range(1, bits + 2)]
        self.chains = np.array(chains, dtype=np.uint64)  # by length - 1 and first segment

    def keys(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(keys, fingerprints, guest): under its own key for each first segment, and as a guest under each key one set bit away."""
        for at in range(len(self.segments)):
            two, following = self.chains[min(1, len(self.chains) - 1)][at], self.segments[(at + 1) % len(self.segments)]
            yield self._named(prints & two, at), prints, False
            for bit in range(64):
                if following >> bit & 1:
                    flipped = prints[(prints >> np.uint64(bit)) & np.uint64(1) == 0]
                    yield self._named((flipped | np.uint64(1 << bit)) & two, at), flipped, True

    def _named(self, part: np.ndarray, at: int) -> np.ndarray:
        """A hash of the two segments; its last six bits tell which segment is first."""
        return mix(part + np.uint64(at)) & ~np.uint64(63) | np.uint64(at)

    def near(self, a: np.ndarray, b: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Which of the pairs met under the keys are links: each longer chain drops pairs before the next is looked at."""
        left, first = np.arange(len(a)), (keys & np.uint64(63)).astype(np.int64)
        for budget, chain in enumerate(self.chains):
            left = left[np.bitwise_count((a[left] ^ b[left]) & chain[first[left]]) <= budget]
        return left


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining each a with its b; a label is the smallest member of its set."""
    while True:
        high, low = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
        apart = high != low
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def forest(ring: Ring, keys: np.ndarray, prints: np.ndarray, guest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints found near each other under a common key; guests are not compared with each other."""
    order = np.lexsort((guest, keys))
    keys, guest = keys[order], guest[order]
    distinct, own = np.unique(prints[order], return_inverse=True)
    end = np.searchsorted(keys, keys, side="right")
    label, waiting, held = np.arange(len(distinct)), [], 0
    at, step = np.flatnonzero(~guest), 0
    while len(at):
        step += 1
        at = at[at + step < end[at]]
        asked = at[label[own[at]] != label[own[at + step]]]
        found = asked[ring.near(distinct[own[asked]], distinct[own[asked + step]], keys[asked])]
        if len(found):
            waiting.append((own[found], own[found + step]))
            held += len(found)
        if held > len(distinct) or (held and not len(at)):
            label, waiting, held = merged(label, *map(np.concatenate, zip(*waiting, strict=True))), [], 0
    linked = np.flatnonzero(label != np.arange(len(label)))
    return distinct[linked], distinct[label[linked]]


def _across_tiles(members: DataFrame, links: DataFrame, ring: Ring) -> DataFrame:
    """Links between the tiles of crowded keys (key, tile, fingerprint, guest).

    Under each key most fingerprints belong to one family by now; only the others are compared with all tiles.
    """
    named = members.join(components(links), F.col("fingerprint") == F.col("id"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = stored(named.select("key", "tile", "fingerprint", "component"), "crowded-keys")
    largest = named.groupBy("key", "component").count().groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = named.join(largest, "key").where("component <> largest").groupBy("key", F.col("tile").alias("home")).agg(F.collect_list("fingerprint").alias("guests"))
    tiles = named.groupBy("key", "tile").agg(F.collect_list("fingerprint").alias("hosts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, guests, hosts in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                hosts = np.array(hosts, dtype=np.int64).view(np.uint64)
                for one in np.array(guests, dtype=np.int64).view(np.uint64):
                    found = hosts[ring.near(np.broadcast_to(one, hosts.shape), hosts, np.full(hosts.shape, key, np.int64).view(np.uint64))]
                    yield pa.record_batch([pa.array(np.full(len(found), one).view(np.int64)), pa.array(found.view(np.int64))], ["a", "b"])

    return outside.join(tiles, "key").where("home <> tile").select("key", "guests", "hosts").mapInArrow(run, "a long, b long")


def near_fingerprints(prints: DataFrame, bits: int = 4, tile_prints: int = TILE_PRINTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fingerprint``) within ``bits`` differing bits.

    A key with more than ``tile_prints`` fingerprints is split into tiles; what is not in the
    key's largest family after that is also compared across tiles, so no link is lost.
    """
    ring = Ring(bits)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, found, guest in ring.keys(batch.column(0).to_numpy().view(np.uint64)):
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(found.view(np.int64)), pa.array(np.full(len(keys), guest))], ["key", "fingerprint", "guest"])

    def linked(rows: pa.Table) -> pa.Table:
        a, b = forest(ring, rows["key"].to_numpy().view(np.uint64), rows["fingerprint"].to_numpy().view(np.uint64), rows["guest"].to_numpy())
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    keys = prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long, guest boolean")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(sizes.withColumn("tiles", F.ceil(F.col("n") / tile_prints)), "shared-keys")
    groups = max(1, -(-(shared.agg(F.sum("n")).first()[0] or 0) // GROUP_ROWS))
    placed = keys.join(shared.hint("merge"), "key").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
    grouped = placed.groupBy(F.pmod(F.xxhash64("key", "tile"), F.lit(groups)).alias("group"))
    links = stored(grouped.applyInArrow(linked, "a long, b long"), "fingerprint-links")
    if not shared.where("tiles > 1").take(1):
        return links
    members = placed.where("tiles > 1").select("key", "tile", "fingerprint")
    return links.unionByName(_across_tiles(members, links, ring))


def simhash_families(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, bits: int = 4, tile_prints: int = TILE_PRINTS) -> DataFrame:
    """Families of texts whose fingerprints are linked by at most ``bits`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component``, the smallest id reachable over links. Words are lower-cased (A-Z) runs between
    ASCII white space; a text of fewer words than a shingle is one shingle, and one without words,
    null included, has fingerprint 0 and is linked like any other. Repeated ids count once for
    each row; a row without an id gets its family's component, null if no member has an id.
    """
    rows = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    families = components(near_fingerprints(prints, bits, tile_prints)).withColumnRenamed("id", "fingerprint")
    named = stored(prints.join(families.hint("merge"), "fingerprint", "left").withColumn("family", F.coalesce("component", "fingerprint")).drop("component"), "families")
    smallest = named.groupBy("family").agg(F.min("first").alias("component"))
    joined = join_uneven(rows, stored(named.join(smallest.hint("merge"), "family").select("fingerprint", "component", "n"), "members"), "fingerprint", "n")
    return joined.select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their near-duplicate families."""
    return simhash_families(read_table(spark, folder, "documents")).withColumnRenamed("component", "component_id")
