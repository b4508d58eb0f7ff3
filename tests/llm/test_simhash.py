"""SimHash families against brute force, on small tables built here (all texts are made up)."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from factorlake.llm import simhash
from factorlake.llm.tables import join_uneven

COLUMNS = "doc_id long, text string, fingerprint string, component string, n string"


def slow_fingerprint(text: str | None, size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_families(prints: list[int], bits: int) -> list[int]:
    """The first member of each one's family."""
    family = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= bits and family[i] != family[j]:
                low, high = sorted((family[i], family[j]))
                family = [low if f == high else f for f in family]
    return family


def test_documents_equal_brute_force(spark):
    rng = random.Random(3)
    base = [f"Word{rng.randrange(300)}" for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "é" * 3000, "again " * 60, "\x0bA\x0cb c\x1cd  e\r\nf\x00g", " ".join(base * 60)]
    texts += [" ".join(base)] * 3
    for i in range(60):  # edited copies at growing distance
        copy = list(base)
        for at in rng.sample(range(400), i // 3):
            copy[at] = f"new{i}-{at}"
        texts.append(("\n" if i % 2 else " ").join(copy))
    rows = [(10 + i, t, "x", "y", "z") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.simhash_families(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [got[10 + i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[10 + i]["component"] for i in range(len(texts))] == [10 + f for f in slow_families(prints, 4)]
    assert len(set(slow_families(prints, 4))) > 5


@pytest.mark.parametrize("tile_prints", [7, 10_000])
@pytest.mark.parametrize("bits", [1, 4])
def test_no_link_is_lost(spark, bits, tile_prints):
    rng = random.Random(bits)
    prints = [0, (1 << 64) - 1]
    for centre in [rng.getrandbits(64) for _ in range(12)] + [0]:
        for far in range(1, 20):  # chains and balls around centres, also at the ends of the ring
            prints.append(centre ^ sum(1 << b for b in rng.sample(range(64), far % 9)))
            prints.append(prints[-1] ^ (1 << rng.randrange(64)) ^ (1 << 63))
    prints = sorted(set(prints))
    family = slow_families(prints, bits)
    assert len(set(family)) < len(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bits, tile_prints).collect()
    at = {p: i for i, p in enumerate(signed)}
    label = simhash.merged(np.arange(len(prints)), np.array([at[r["a"]] for r in links]), np.array([at[r["b"]] for r in links]))
    assert label.tolist() == family


def test_rows_without_ids_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c d e", "", "", ""), (7, "a b c d e", "", "", ""), (7, "other words here now", "", "", ""), (None, "nothing like it at all", "", "", "")]
    got = simhash.simhash_families(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r["doc_id"] or 0, r["component"] or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.simhash_families(spark.createDataFrame([], COLUMNS)).collect() == []


def test_keys_that_grow_with_the_rows_are_not_broadcast(spark):
    rows = spark.range(5000).selectExpr("id % 2500 AS key")
    joined = join_uneven(rows, rows.groupBy("key").count(), "key", "count")
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 5000
