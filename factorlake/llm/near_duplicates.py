"""Near-duplicate texts by a multi-index Hamming join of MinHash signatures.

A text is its set of word shingles. Its signature has ``CHUNKS * FIELDS`` fields of
eight bits, one per MinHash function; two texts differ in about as large a share of
the fields as their sets differ. The signature is cut into chunks. If two signatures
differ in fewer than ``2 * CHUNKS`` fields, some chunk differs in at most one, so
indexing each chunk with each field left out in turn finds every such pair.

Pairs are never listed. The most central text of each index entry stands for the
entry, and the texts that share it are compared in groups of bounded size, on their
full sets, and only as long as they are not linked yet. Equal sets are one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.components import components
from factorlake.llm.tables import read_table, stored
from factorlake.llm.words import LOWER, WHITE_SPACE, Block, blocks, mix, window_hashes

CHUNKS, FIELDS = 10, 6
GROUP_TEXTS = 1000
_ODD = mix(np.arange(1, CHUNKS * FIELDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows, sorted within each row, and where each row's begin.

    A text of fewer words than a shingle is one shingle.
    """
    n = np.diff(block.offsets)
    rows = block.row_of_word()
    windows = window_hashes(block.hashes, size)
    inside = rows[: len(windows)] == rows[len(rows) - len(windows) :]
    owner, found = [rows[: len(windows)][inside]], [windows[inside]]
    for few in range(1, size):
        short = np.flatnonzero(n == few)
        owner.append(short)
        found.append(window_hashes(block.hashes, few)[block.offsets[short]] if len(short) else np.zeros(0, np.uint64))
    owner, found = np.concatenate(owner), np.concatenate(found)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(block.rows + 1))


def signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of 8-bit fields per set that is not empty."""
    starts = begins[:-1][np.diff(begins) > 0]
    out = np.zeros((len(starts), len(_ODD)), dtype=np.uint8)
    for field, odd in enumerate(_ODD if len(starts) else ()):
        out[:, field] = mix(np.minimum.reduceat(shingles * odd ^ (shingles >> np.uint64(32)), starts)).astype(np.uint8)
    return out


def index_keys(fields: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk with every one of its fields left out."""
    keys = []
    for chunk in range(CHUNKS):
        part = fields[:, chunk * FIELDS : (chunk + 1) * FIELDS].astype(np.uint64)
        for out in range(FIELDS):
            key = np.full(len(fields), chunk * FIELDS + out, dtype=np.uint64)
            for field in range(FIELDS):
                if field != out:
                    key = (key << np.uint64(8)) | part[:, field]
            keys.append(mix(key))
    return np.stack(keys, axis=1)


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """Of (id, text): the number of distinct shingles, a 128-bit digest of their set, and the signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), WHITE_SPACE, LOWER):
                shingles, begins = shingle_sets(block, size)
                some = np.flatnonzero(np.diff(begins))
                digest = np.zeros((block.rows, 2), dtype=np.uint64)
                for k in range(2 if len(some) else 0):
                    digest[some, k] = np.add.reduceat(mix(shingles + np.uint64(k)), begins[some])
                fields = np.zeros((block.rows, len(_ODD)), dtype=np.uint8)
                fields[some] = signatures(shingles, begins)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(_ODD)), block.rows, [None, pa.py_buffer(fields.tobytes())]).cast(pa.binary())
                yield pa.record_batch([batch.column(0).slice(block.first_row, block.rows), pa.array(np.diff(begins)), pa.array(digest[:, 0].view(np.int64)), pa.array(digest[:, 1].view(np.int64)), packed], ["id", "n", "d1", "d2", "fields"])

    return docs.mapInArrow(run, "id long, n long, d1 long, d2 long, fields binary")


def groups(texts: DataFrame) -> DataFrame:
    """Pairs (hub, id) such that texts sharing an index key share a hub; a hub is in its own group.

    The hub of a key is the text that meets most others over all keys, which in a family of
    edited copies is the one closest to the original.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(-1, len(_ODD))
            keys = index_keys(fields).view(np.int64)
            yield pa.record_batch([pa.array(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), keys.shape[1]))], ["key", "id"])

    keys = texts.select("id", "fields").mapInArrow(run, "key long, id long")
    common = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("met")).where("met > 1"), "common-keys")
    shared = stored(keys.join(common, "key"), "shared-keys")
    central = stored(shared.groupBy("id").agg(F.sum("met").alias("met")), "central")
    hubs = shared.select("key", "id").join(central, "id").groupBy("key").agg(F.max(F.struct("met", (-F.col("id")).alias("id")))["id"].alias("hub"))
    return shared.join(stored(hubs, "hubs"), "key").select((-F.col("hub")).alias("hub"), "id").distinct()


class _Texts:
    """Shingle sets of the texts of one group, with what is linked so far."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, size: int):
        parts = [shingle_sets(b, size) for b in blocks(texts, WHITE_SPACE, LOWER)]
        self.ids, self.n = ids, np.concatenate([np.diff(begins) for _, begins in parts])
        self.shingles = np.concatenate([shingles for shingles, _ in parts])
        self.begins = np.concatenate([[0], np.cumsum(self.n)])
        self.label = np.arange(len(ids))
        self.links: list[tuple[int, int]] = []

    def compare(self, pivot: int, others: np.ndarray, percent: int) -> None:
        """Link the pivot with those of the others that are similar enough and not linked with it yet."""
        n = self.n[pivot]
        others = others[(self.label[others] != self.label[pivot]) & (100 * np.minimum(self.n[others], n) >= percent * np.maximum(self.n[others], n))]
        if not len(others):
            return
        own = self.shingles[self.begins[pivot] : self.begins[pivot + 1]]
        lengths = self.n[others]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(self.begins[others] - (ends - lengths), lengths)
        theirs = self.shingles[at]
        found = own[np.minimum(np.searchsorted(own, theirs), n - 1)] == theirs
        shared = np.add.reduceat(found, ends - lengths, dtype=np.int64)
        for other in others[100 * shared >= percent * (n + lengths - shared)].tolist():
            if self.label[other] != self.label[pivot]:
                self.links.append((int(self.ids[pivot]), int(self.ids[other])))
                self.label[self.label == self.label[other]] = self.label[pivot]

    def outside_largest(self) -> np.ndarray:
        return self.label != np.bincount(self.label).argmax()


def most_different(percent: int, missed: float = 1e-6) -> int:
    """In how many fields two signatures may differ before their sets overlap by ``percent`` with a chance below ``missed`` only."""
    n, p = len(_ODD), 1 - percent / 100
    beyond = np.cumsum([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n, -1, -1)])[::-1]
    return int(np.flatnonzero(beyond >= missed)[-1])


def _visits(members: DataFrame, alone: DataFrame, percent: int) -> DataFrame:
    """Texts (hub, home, tile, id, outer) that may have a partner across two tiles of a hub, judged by signatures.

    ``alone`` holds the texts (hub, tile, id) that look for one. A tile's signatures travel as one packed row.
    """
    limit, width = most_different(percent), len(_ODD)

    def pack(rows: pa.Table) -> pa.Table:
        fields = b"".join(rows["fields"].to_pylist())
        return pa.table({"hub": rows["hub"][:1], "tile": rows["tile"][:1], "ids": pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())), "signs": pa.array([fields], pa.binary())})

    def meet(rows: pa.Table) -> pa.Table:
        (row,) = rows.to_pylist()
        guests, hosts = (np.frombuffer(row[k], np.uint8).reshape(-1, width) for k in ("guest_signs", "signs"))
        some, met = np.zeros(len(guests), bool), np.zeros(len(hosts), bool)
        for i, guest in enumerate(guests):
            near = np.count_nonzero(hosts != guest, axis=1) <= limit
            some[i] = near.any()
            met |= near
        ids = np.concatenate([np.array(row["guests"], np.int64)[some], np.array(row["ids"], np.int64)[met]])
        same = {k: pa.array(np.full(len(ids), row[k], np.int64)) for k in ("hub", "home", "tile")}
        return pa.table({**same, "id": pa.array(ids), "outer": pa.array(np.arange(len(ids)) < some.sum())})

    packed = "hub long, tile long, ids array<long>, signs binary"
    hosts = stored(members.groupBy("hub", "tile").applyInArrow(pack, packed), "tile-signatures")
    guests = stored(members.join(alone, ["hub", "tile", "id"]).groupBy("hub", "tile").applyInArrow(pack, packed), "guest-signatures")
    guests = guests.select("hub", F.col("tile").alias("home"), F.col("ids").alias("guests"), F.col("signs").alias("guest_signs"))
    homes = guests.select("hub", "home").join(hosts.select("hub", "tile"), "hub").where("home <> tile")
    pairs = homes.join(guests, ["hub", "home"]).join(hosts, ["hub", "tile"])
    return pairs.groupBy("hub", "home", "tile").applyInArrow(meet, "hub long, home long, tile long, id long, outer boolean")


def _link_groups(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) inside each group (hub, tile, home), and with b null the ids left outside the hub's family.

    Rows marked ``outer`` come from the tile ``home`` of the same hub and are compared with the rest only,
    so a group holds two tiles at most.
    """

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("outer", "ascending"), ("first", "descending"), ("id", "ascending")])
        texts = _Texts(rows["id"].to_numpy(), rows["text"].combine_chunks(), size)
        outer = rows["outer"].to_numpy()
        if outer.any():
            inner = np.flatnonzero(~outer)
            for pivot in np.flatnonzero(outer):
                texts.compare(pivot, inner, percent)
            left = np.zeros(0, dtype=np.int64)
        else:
            done = np.zeros(len(outer), dtype=bool)
            pivot: int | None = 0
            while pivot is not None:
                done[pivot] = True
                texts.compare(pivot, np.flatnonzero(~done), percent)
                waiting = np.flatnonzero(texts.outside_largest() & ~done)
                pivot = int(waiting[0]) if len(waiting) else None
            left = texts.ids[texts.label != texts.label[0]]  # the hub comes first and is in every tile
        a, b = [x for x, _ in texts.links] + left.tolist(), [y for _, y in texts.links] + [None] * len(left)
        hub = pa.array([rows["hub"][0].as_py()] * len(a), pa.int64())
        return pa.table({"hub": hub, "tile": pa.array([rows["tile"][0].as_py()] * len(a), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("hub", "tile", "home").applyInArrow(run, "hub long, tile long, a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """Families of texts whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per input row: the id, ``n_shingles`` and ``component``, the smallest id
    reachable over links. Words are lower-cased (A-Z) runs between ASCII white space. Texts
    without words, null ones included, are linked with nothing. Ids are whole numbers;
    rows without one are left out, and rows that repeat one are treated alike if their texts are equal.
    A large group is split into tiles; a text that is not linked with the group's hub in its own tile is
    compared with the texts of the other tiles whose signatures are near, so no link is lost at a border.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    profile = stored(profiles(source, shingle_words), "profiles")
    alike = stored(profile.where("n > 0").groupBy("d1", "d2", "fields").agg(F.min("id").alias("id")), "distinct-sets")
    grouped = stored(groups(alike), "groups")
    tiles = stored(grouped.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / group_texts).alias("tiles")), "tiles")
    placed = grouped.join(tiles, "hub").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles")).withColumn("first", F.col("id") == F.col("hub"))
    placed = placed.withColumn("tile", F.explode(F.when(F.col("first"), F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(F.array("tile"))))
    members = stored(source.join(placed, "id").dropDuplicates(["hub", "tile", "id"]).withColumn("home", F.col("tile")).withColumn("outer", F.lit(False)), "group-texts")
    found = stored(_link_groups(members, shingle_words, percent), "found")
    alone = found.where("b is null").join(tiles.where("tiles > 1"), "hub").select("hub", "tile", F.col("a").alias("id"))
    split = placed.where("tiles > 1 and not first").join(alike.select("id", "fields"), "id").dropDuplicates(["hub", "tile", "id"])
    visits = stored(_visits(split, alone, percent), "visits")
    texts = members.where("not first").select("hub", F.col("tile").alias("at"), "id", "text", "first")
    visits = visits.withColumn("at", F.when(F.col("outer"), F.col("home")).otherwise(F.col("tile")))
    across = _link_groups(texts.join(visits, ["hub", "at", "id"]), shingle_words, percent)
    links = found.where("b is not null").select("a", "b").unionByName(across.where("b is not null").select("a", "b"))
    families = components(links).withColumnRenamed("id", "set_id")
    named = alike.withColumnRenamed("id", "set_id").join(families, "set_id", "left").select("d1", "d2", "fields", F.coalesce("component", "set_id").alias("component"))
    joined = profile.join(named, ["d1", "d2", "fields"], "left")
    return joined.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate families of all documents on word pairs; the smallest id of each is kept."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))
