"""Conversation repair against exhaustive search; all turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from factorlake.llm import conversations
from factorlake.llm.conversations import CLOSING, COSTS, cheapest

LEGAL = re.compile("(s?(ua)+)?")


def exhaustive(initials: str, faults: str) -> tuple[int, str]:
    """Lowest cost and first audit over all edits with up to two inserted turns in a row."""
    inserts = ["", *"ua", *map("".join, product("ua", repeat=2))]
    found = []
    for choice in product(*[[(i, e) for i in inserts for e in ("D", "K", "Ru", "Ra")] for _ in initials], [(i, "") for i in inserts]):
        roles, audit, cost = "", "", 0
        for (inserted, edit), initial, fault in zip(choice, [*initials, ""], [*faults, ""], strict=True):
            roles += inserted + ("" if edit in ("D", "") else initial if edit == "K" else edit[1])
            audit += "I" * len(inserted) + edit[:1]
            cost += 5 * len(inserted) + COSTS.get(edit[:1], 0) + (5 if fault == "t" and edit != "D" else 0)
            if fault in ("b", "d") and edit != "D":
                cost = 1000
        if cost < 1000 and LEGAL.fullmatch(roles):
            found.append((cost, audit))
    return min(found)


def plain(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """The same by comparing whole strings."""
    turn = {"0": "U", "S": "U", "P": "U", "U": "P"}
    kept = {("0", "s"): "S", ("0", "u"): "U", ("S", "u"): "U", ("P", "u"): "U", ("U", "a"): "P"}
    best = {"0": (0, "")}
    for initial, fault in zip(initials, faults, strict=True):
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                best[turn[state]] = min(best.get(turn[state], (9**9, "")), (cost + 5, audit + "I"))
        after: dict[str, tuple[int, str]] = {}
        for state, (cost, audit) in best.items():
            ways = [(state, 2, "D")]
            if fault not in ("b", "d"):
                extra = 5 * (fault == "t")
                ways += [(turn[state], 1 + extra, "R")] + ([(kept[state, initial], extra, "K")] if (state, initial) in kept else [])
            for to, more, letter in ways:
                after[to] = min(after.get(to, (9**9, "")), (cost + more, audit + letter))
        best = after
    return min((cost + {"S": 10, "U": 5}.get(state, 0), audit + {"S": "II", "U": "I"}.get(state, "")) for state, (cost, audit) in best.items())


def outcome(initials: str, faults: str) -> tuple[int, str]:
    audits, best = cheapest(initials, faults)
    return min((cost + 5 * len(CLOSING[state]), audits.text(node) + CLOSING[state]) for state, (cost, node) in best.items())


def test_audits_equal_exhaustive_search():
    rng = random.Random(1)
    for initials in ["", *map("".join, product("sua-", repeat=2)), *("".join(rng.choices("suaa-", k=3)) for _ in range(12))]:
        faults = "".join(rng.choices("---tbd", k=len(initials)))
        assert outcome(initials, faults) == exhaustive(initials, faults) == plain(list(initials), list(faults)), (initials, faults)


def test_long_audits_and_hash_collisions(monkeypatch):
    rng = random.Random(2)
    cases = [("".join(rng.choices("suuaa-", k=n)), "".join(rng.choices("-----tbd", k=n))) for n in (40, 300, 2000)]
    cases += [("u" * 500, "-" * 500), ("a" * 500, "-" * 500), ("ua" * 250, "t" * 500)]
    for base in (conversations._BASE, 0, 1):  # the last two give equal hashes for unequal strings
        monkeypatch.setattr(conversations, "_BASE", base)
        for initials, faults in cases[: 6 if base > 1 else 1]:
            assert outcome(initials, faults) == plain(list(initials), list(faults))


@pytest.fixture
def small_pieces(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tables_equal_plain_repair(spark, small_pieces):
    rng = random.Random(4)
    roles = ["user", "assistant", "system", "tool", "", None, "user", "assistant"]
    rows: list[tuple] = [(7, t, rng.choice(roles), rng.choice(["Fine.", f"Turn {t}!", f"Turn {t} \n", "", " \t", None, f"{t}?"])) for t in range(600)]
    rows += [(conv, rng.choice([None, *range(6)]), rng.choice(roles), f"{rng.randrange(9)}" + rng.choice(["", ".", "!\n"])) for conv in [None, *range(8, 60)] for _ in range(rng.randrange(1, 9))]
    rows += [(100, 3, "user", "again.")] * 50 + [(101, None, "user", "é" * 100_000 + ".")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn long, role string, text string, piece string, fault string").repartition(4)
    edits = conversations.repair_conversations(turns)
    got = {r["conv_id"]: r for r in conversations.audit_report(edits).collect()}
    repaired: dict = {}
    for r in sorted(edits.where("edit <> 'D'").collect(), key=lambda r: (r["piece"], r["step"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    own: dict = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(own)
    for conv, listed in own.items():
        listed.sort()
        seen, faults = set(), []
        for _, _, role, text in listed:
            bare = text.strip(" \t\n\v\f\r")
            faults.append("b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t")
            seen.add((role, text))
        cost, audit = plain([role[:1] for _, _, role, _ in listed], faults)
        r = got[conv]
        assert (r["cost"], r["audit"]) == (cost, audit), conv
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in "bdt"]
        assert r["illegal"] == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(listed[:-1], listed[1:], strict=True))
        numbers = {turn for known, turn, _, _ in listed if known}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        left = repaired.get(conv, [])
        assert LEGAL.fullmatch("".join(role[0] for role, _ in left))
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
    assert edits.where("conv_id = 7").select("piece").distinct().count() > 1


def test_no_turns(spark):
    nothing = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    edits = conversations.repair_conversations(nothing)
    assert edits.collect() == [] and conversations.audit_report(edits).collect() == []
