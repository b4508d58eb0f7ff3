"""Text operators against brute force, on small tables built here.

All texts, labels and credentials below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlake.llm import contamination, likelihood, mixing, near_duplicates, quality, repeats, secrets, token_shards, toxicity
from factorlake.llm.components import components
from factorlake.llm.lattice import Lattice

COLUMNS = "doc_id long, text string, source string, component string, copies string"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, passage = words(1, 300), words(2, 40)
    near = [*base[:100], "changed", *base[101:]]
    rows = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one", 5: "ONE two", 10: " ".join(base), 11: " ".join(base), 12: " ".join(near)}
    rows |= {20 + i: " ".join(words(50 + i, 60) + passage + words(90 + i, 5)) for i in range(6)}
    rows |= {30: " ".join(words(3, 30_000)), 31: "é" * 5000, 32: " ".join(["again"] * 50)}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 3 else f"s{i % 3}", "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("range_bytes", [1_000, 12_000_000])
def test_repeats_equal_brute_force(docs, texts, range_bytes):
    split = {i: (t or "").split() for i, t in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for i, own in split.items():
        for j in range(len(own) - 12):
            first.setdefault(tuple(own[j : j + 13]), i)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, range_bytes=range_bytes).collect()}
    assert set(got) == set(texts)
    for i, own in split.items():
        keep = [True] * len(own)
        for j in range(len(own) - 12):
            if first[tuple(own[j : j + 13])] < i:
                keep[j : j + 13] = [False] * 13
        assert got[i]["text"] == " ".join(w for w, k in zip(own, keep) if k), i
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), len(own) - sum(keep))


@pytest.mark.parametrize("group_texts", [2, 1000])
def test_families_equal_brute_force(spark, docs, texts, group_texts):
    rng = random.Random(5)
    more = dict(texts)
    for i in range(40, 60):  # edited copies at growing distance from one original
        copy = words(7, 200)
        for at in rng.sample(range(200), i - 40):
            copy[at] = f"new{i}-{at}"
        more[i] = " ".join(copy)
    sets = {}
    for i, t in more.items():
        own = (t or "").lower().split()
        sets[i] = {tuple(own)} if len(own) == 1 else set(zip(own, own[1:]))
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    df = spark.createDataFrame(list(more.items()), "doc_id long, text string")
    got = near_duplicates.near_duplicates(df, shingle_words=2, group_texts=group_texts).collect()
    assert {r["doc_id"]: r["component"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}


def test_a_task_compares_two_tiles_at_most(spark, monkeypatch):
    template = words(11, 75, 10**6)
    pages = [" ".join([*template, *words(100 + i // 2, 30, 10**6), f"page{i}"]) for i in range(120)]  # pairs of near copies on one template
    link, largest = near_duplicates._link_groups, []

    def counted(members, size, percent):
        group = [c for c in ("hub", "tile", "home") if c in members.columns]
        largest.append(members.groupBy(group).count().agg(F.max("count")).first()[0] or 0)
        return link(members, size, percent)

    monkeypatch.setattr(near_duplicates, "_link_groups", counted)
    df = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(df, shingle_words=2, group_texts=10).collect()
    assert {r["doc_id"]: r["component"] for r in got} == {i: i - i % 2 for i in range(120)}
    assert max(largest) <= 2 * largest[0], largest


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, 101)], "a long, b long")
    assert {r["id"]: r["component"] for r in components(path).collect()} == {**{i: 0 for i in range(21)}, 100: 100, 101: 100}


@pytest.mark.parametrize("item_bytes", [300, 16_000_000])
def test_benchmark_matches_equal_brute_force(spark, docs, texts, item_bytes):
    passage = words(2, 40)
    items = {1: " ".join(passage[5:30]), 2: "ONE!", 3: None, 4: "", 5: " ".join(words(3, 30_000)[-12:]), 6: "nowhere to be found"}
    benchmark = spark.createDataFrame([*items.items(), (None, "two"), (1, items[1])], "item_id long, text string")
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    windows: dict[tuple, set] = {}
    for item, t in [*items.items(), (None, "two")]:
        own = split((t or "").lower())
        for j in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[j : j + 10]), set()).update([] if item is None else [str(item)])
    found = docs.select("doc_id", contamination.benchmark_matches(F.col("text"), benchmark, item_bytes=item_bytes).alias("m")).collect()
    for row in found:
        own = split((texts[row["doc_id"]] or "").lower())
        hit, names = set(), set()
        for window, owners in windows.items():
            for j in range(len(own) - len(window) + 1):
                if own[j] == window[0] and tuple(own[j : j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    names |= owners
        assert row["m"]["n_words"] == len(own) and row["m"]["items"] == sorted(names), row["doc_id"]
        assert {w for s in row["m"]["hits"] for w in range(s["start"], s["end"])} == hit


def test_credentials_and_their_owners(spark):
    key, own = "AKIA" + "B2" * 8, "0f" * 15  # made-up credentials
    rows = [(1, f'é token = "{own}" x', "a"), (2, f"{key} and password=short", "a"), (3, f"see {key}", "b"), (4, None, None), (5, "secret=token: abcdefgh", "c")]
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s["kind"], s["start"], s["end"], s["live"]) for s in found[1]] == [(0, 2, 41, True), (2, 11, 41, True)]
    assert [(s["start"], s["end"], s["n_owners"], s["live"]) for s in found[3]] == [(4, 24, 2, False)]
    assert found[4] == [] and found[5] == [] and found[1][1]["value"] == hashlib.sha256(own.encode()).hexdigest()


def test_token_sequences_round_trip(docs, texts, tmp_path):
    encoder = token_shards.default_encoder()
    ordered = token_shards.training_order(docs, encoder, length=64, shard_sequences=50)
    rows = ordered.orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows))) and set().union(*(r["doc_ids"] for r in rows)) == set(texts)
    total = sum(len(encoder.encoding.encode_ordinary(t or "")) + 1 for t in texts.values())
    assert sum(r["n_tokens"] for r in rows) == total
    token_shards.write_shards(ordered, str(tmp_path / "shards"))
    kind = token_shards.record_type(encoder, 64)
    for shard in range(-(-len(rows) // 50)):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("part-*")
        records = np.fromfile(file, dtype=kind)
        assert [r["tokens"].tobytes() for r in records] == [bytes(r["tokens"]) for r in rows[50 * shard : 50 * shard + 50]]


def test_a_text_is_encoded_at_once_and_a_very_long_one_in_parts(monkeypatch):
    encoder, calls = token_shards.default_encoder(), []
    whole = encoder.encoding

    class Counted:
        def encode_ordinary(self, text: str) -> list[int]:
            calls.append(text)
            return whole.encode_ordinary(text)

    encoder._encoding = Counted()
    rows = ["one two  three\u00a0 \n four", "", "".join(random.Random(0).choices("ab1!' \n\u00a0\x1cé中", k=5000))]
    data = np.frombuffer("".join(rows).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(row.encode()) for row in rows)])
    expected = [i for row in rows for i in (*whole.encode_ordinary(row), encoder.end)]
    ids, ends = encoder.encode(data, bounds)
    assert ids.tolist() == expected and calls == [rows[0], rows[2]] and ends[-1] == len(expected)
    monkeypatch.setattr(token_shards, "PARTS", re.compile(token_shards.PARTS.pattern.replace("1000000", "50")))
    assert encoder.encode(data, bounds)[0].tolist() == expected and len(calls) > 20


def test_documents_are_written_as_shards(docs, spark, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_shards.document_tokens(spark, str(tmp_path), path=str(tmp_path / "shards")).orderBy("slot").collect()
    (file,) = (tmp_path / "shards" / "shard=0").glob("part-*")
    records = np.fromfile(file, dtype=token_shards.record_type(token_shards.default_encoder()))
    assert rows and [r["tokens"].tobytes() for r in records] == [bytes(r["tokens"]) for r in rows]


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 65_537])
def test_permutation_is_one_to_one(total):
    assert sorted(token_shards.permute(np.arange(total), total, key=3).tolist()) == list(range(total))


def test_balanced_sampling_keeps_totals():
    rng = np.random.default_rng(0)
    size, chance = rng.integers(1, 1000, 5000), np.full(5000, 0.3)
    taken = mixing.settle(chance, size, rng, land=True)
    assert set(taken) <= {0.0, 1.0} and abs(taken.sum() - 1500) <= 2 and abs(taken @ size - chance @ size) <= 1000


def test_targets_fill_up_and_share_the_rest(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 100), ("c", 10), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(totals).collect()}
    assert got == pytest.approx({"a": 200.0, "b": 95.0, "c": 20.0, None: 0.0})


def test_segmentations_add_up():
    pieces = {b" a": 0.2, b" ": 0.1, b"a": 0.3, b"b": 0.1, b"ab": 0.2, b" ab": 0.1}
    assert 10 ** likelihood.word_log10(b"ab", pieces, 3) == pytest.approx(0.1 + 0.2 * 0.1 + 0.1 * 0.2 + 0.1 * 0.3 * 0.1)
    assert likelihood.word_log10(b"a" * 5000, pieces, 3) == pytest.approx(np.log10(0.2 + 0.1 * 0.3) + 4999 * np.log10(0.3), rel=1e-9)


def test_pieces_adapt_in_three_rounds(spark):
    pieces = {b" a": 0.2, b" ": 0.1, b"a": 0.3, b"b": 0.1, b"ab": 0.2, b" ab": 0.1}
    seen = spark.createDataFrame([(b"abab", 9000, 9000), (b"aab", 500, 500), (b"ba", 70, 70)], "word binary, trained long, trained0 long")
    two, three = (likelihood.adapt_pieces(seen, pieces, 1, rounds=n, prior=1.0) for n in (2, 3))
    assert likelihood.adapt_pieces(seen, pieces, 1, prior=1.0) == pytest.approx(three) and abs(three - two).max() > 1e-4


def test_batched_segmentations_equal_the_recursion():
    pieces = {b" a": 0.2, b" ": 0.1, b"a": 0.3, b"b": 0.1, b"ab": 0.2, b" ab": 0.1}
    pick = random.Random(4)
    made = ["".join(pick.choices("ab", k=pick.randrange(1, 40))).encode() for _ in range(200)]
    lattice, given = Lattice(list(pieces)), np.array(list(pieces.values()))[:, None]
    got = lattice.log10(made, lattice.scaled(np.hstack([given, given / 2])))
    assert got[:, 0] == pytest.approx([likelihood.word_log10(w, pieces, 3) for w in made])
    assert got[:, 1] == pytest.approx([likelihood.word_log10(w, {k: p / 2 for k, p in pieces.items()}, 3) for w in made])
    uses = lattice.uses(made, np.ones((len(made), 1)), lattice.scaled(given))[:, 0]
    assert uses @ [len(p) for p in pieces] == pytest.approx(sum(len(w) + 1 for w in made))  # every byte belongs to one piece


def test_likelihood_counts_and_base_equal_brute_force(spark, docs, texts):
    pieces = {bytes([b]): 1 / 256 for b in range(256)}
    split = {i: [*(t or "").lower().split(), "\n"] for i, t in texts.items()}
    learn = {i for i in texts if zlib.crc32(str(i).encode()) % 10}
    count = Counter(w for i in learn for w in split[i])
    total, types = sum(count.values()), len(count)
    results = [{r["doc_id"]: r for r in likelihood.text_likelihood(docs, pieces, head_words=most).collect()} for most in (3, 1000)]
    for i, own in split.items():
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (types + 1))) for w in own)
        for got in results:
            assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in count for w in own), total)
            assert got[i]["base_score"] == pytest.approx(base) and np.isfinite(got[i]["score"]) and got[i]["score"] < 0
        assert results[0][i]["score"] == pytest.approx(results[1][i]["score"], rel=1e-5)


def test_ordinal_model_recovers_graded_ratings():
    rng = np.random.default_rng(1)
    grades = rng.integers(0, 4, 800)
    texts = pa.array([" ".join("word!!" if rng.random() > 0.2 + 0.2 * g else "word" for _ in range(80)) for g in grades], pa.large_string())
    model = quality.fit(texts, grades, np.ones(len(grades)))
    assert (np.diff(model.thresholds) > 0).all()
    from factorlake.llm.words import blocks

    expected = np.concatenate([quality.tail_probabilities(b, model).sum(axis=1) for b in blocks(texts)])
    assert np.corrcoef(expected, grades)[0, 1] > 0.9


def test_quality_knows_words_of_one_shape():
    # Made-up prose and advertising: both have the same word shapes, so only the words differ.
    pick, good = random.Random(8), ["river", "stone", "cloud", "maple"]
    bad = ["bonus", "prize", "click", "offer"]
    grades = np.arange(600) % 2
    texts = pa.array([" ".join(pick.choices([f"{pick.randrange(10**5):05d}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(9)] + (good if g else bad), k=60)) for g in grades], pa.large_string())
    model = quality.fit(texts[:400], grades[:400], np.ones(400))
    from factorlake.llm.words import blocks

    expected = np.concatenate([quality.tail_probabilities(b, model)[:, 0] for b in blocks(texts[400:])])
    assert ((expected > 0.5) == (grades[400:] == 1)).mean() > 0.95


def test_misspelt_insult_scores_like_the_known_one():
    rng = np.random.default_rng(2)
    labels = np.arange(600) % 3 == 0
    made = [words(1000 + i, int(rng.integers(20, 200)), 3000) for i in range(600)]
    for own, toxic in zip(made, labels):
        if toxic:
            own[len(own) // 2] = "grumblehead"  # a made-up insult
    model = toxicity.fit(pa.array([" ".join(t) for t in made], pa.large_string()), labels.astype(int), np.ones(600))
    from factorlake.llm.words import LOWER, NOT_ALPHANUMERIC, blocks

    new = pa.array(["w1 w2 grumbleheads w5 w7", "w1 w2 w3 w5 w7", ""], pa.large_string())
    (block,) = blocks(new, NOT_ALPHANUMERIC, LOWER)
    misspelt, clean, empty = toxicity.row_logits(block, model) * model.scale + model.offset
    threshold = np.log(0.3 / 0.7)
    assert misspelt > threshold > clean and empty < threshold


def test_empty_tables_give_empty_results(spark, nothing):
    assert repeats.remove_repeats(nothing).count() == 0
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert secrets.find_secrets(nothing).count() == 0
    assert token_shards.training_order(nothing, token_shards.default_encoder()).count() == 0
    assert likelihood.text_likelihood(nothing, {b" ": 0.5, b"a": 0.5}).count() == 0


def test_secrets_of_rows_that_share_an_id_stay_apart(spark):
    # Made-up credentials.
    rows = [(1, "token = abc123def", "a"), (1, "nothing here", "a"), (None, "password: hunter2hunter2", "b"), (None, None, "b")]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r["doc_id"] or 0, len(r["spans"])) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_toxicity_without_any_words():
    model = toxicity.fit(pa.array(["", None, " \n", "!?"]), np.array([1, 0, 0, 0]), np.ones(4))
    assert np.isclose(1 / (1 + np.exp(-model.bias)), 0.25) and not model.weights.any()


def test_spans_of_a_text_with_very_many_hashes(spark):
    # Made-up values; their spans must equal those of a plain scan.
    pick = random.Random(6)
    text = " é ".join(f"{'x' * pick.randrange(4)} {pick.getrandbits(128):032x}" for _ in range(20_000))
    own = secrets.candidate_spans(F.col("text"))
    spans = spark.createDataFrame([(text,)], "text string").select(own.alias("s")).first()["s"]
    want = [(m.start(), m.end(), hashlib.sha256(m[0].encode()).hexdigest()) for m in re.finditer(secrets.HEX, text)]
    assert [(s["start"], s["end"], s["value"]) for s in spans] == want and len(want) == 20_000
