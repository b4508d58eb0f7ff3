"""Cheapest repair of conversations, with an audit of its edits.

A repaired conversation is empty or an optional system turn followed by user and
assistant turns in pairs. Edits keep, delete or rerole a turn or insert an empty one. A
dynamic programme over four states finds the cheapest edits; of equally cheap ones the
audit that comes first in ASCII order counts. Audits share their beginnings as linked
nodes, so a tie is settled by a search for the longest common prefix.

Conversations of any length are handled: turns are sorted into pieces of bounded size.
Where a conversation runs over several pieces, each piece is repaired for every state it
may begin in, and the states are chosen afterwards from costs alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from factorlake.llm.tables import stored

EMPTY, SYSTEM, USER, PAIR = range(4)  # what the repaired turns so far end with
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (PAIR, "u"): USER, (USER, "a"): PAIR}
NEW_TURN = {EMPTY: USER, SYSTEM: USER, PAIR: USER, USER: PAIR}
NEW_ROLE = {USER: "user", PAIR: "assistant"}
CLOSING = {EMPTY: "", SYSTEM: "II", USER: "I", PAIR: ""}
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5
BATCH_EDITS = 100_000
BLANK, REPEATED, CUT, SOUND = "bdt-"
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Audits:
    """Strings of edits; each node adds a letter to another node and knows its 1st, 2nd, 4th, ... ancestor."""

    def __init__(self):
        self.letter, self.depth, self.code, self.up = [""], [0], [0], [[]]

    def add(self, parent: int, letter: str) -> int:
        up, at = [parent], 0
        while at < len(self.up[up[at]]):
            up.append(self.up[up[at]][at])
            at += 1
        self.letter.append(letter)
        self.depth.append(self.depth[parent] + 1)
        self.code.append((self.code[parent] * _BASE + ord(letter)) % _PRIME)
        self.up.append(up)
        return len(self.up) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def _shortened(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether a's string comes before b's."""
        common = min(self.depth[a], self.depth[b])
        x, y = self._shortened(a, common), self._shortened(b, common)
        if x == y:
            return self.depth[a] < self.depth[b]
        for level in reversed(range(common.bit_length())):
            if level < len(self.up[x]) and self.code[self.up[x][level]] != self.code[self.up[y][level]]:
                x, y = self.up[x][level], self.up[y][level]
        if self.up[x][0] != self.up[y][0]:  # equal hashes of unequal strings
            return self.text(a) < self.text(b)
        return self.letter[x] < self.letter[y] if self.letter[x] != self.letter[y] else self.depth[a] < self.depth[b]


def cheapest(initials: str, faults: str, entry: int = EMPTY) -> tuple[Audits, dict[int, tuple[int, int]]]:
    """For each state after the last turn its lowest cost and the node of its first audit."""
    audits = Audits()
    best = {entry: (0, 0)}

    def offer(states: dict[int, tuple[int, int]], state: int, cost: int, parent: int, letter: str) -> bool:
        if state in states and cost > states[state][0]:
            return False
        node = audits.add(parent, letter)
        if state in states and cost == states[state][0] and not audits.less(node, states[state][1]):
            return False
        states[state] = cost, node
        return True

    for initial, fault in zip(initials, faults, strict=True):
        changed = list(best)
        while changed:
            state = changed.pop()
            if offer(best, NEW_TURN[state], best[state][0] + COSTS["I"], best[state][1], "I"):
                changed.append(NEW_TURN[state])
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + COSTS["D"], node, "D")
            if fault in (BLANK, REPEATED):
                continue
            extra = TRUNCATED if fault == CUT else 0
            if (state, initial) in KEPT:
                offer(after, KEPT[state, initial], cost + extra, node, "K")
            offer(after, NEW_TURN[state], cost + COSTS["R"] + extra, node, "R")
        best = after
    return audits, best


def _sorted_turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in order: ``piece`` numbers runs of bounded size, ``at`` the turns within one."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(to) for c, to in ((role, "role"), (text, "text"))))
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    rows = rows.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 40), "copy")
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").drop("copy")
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    fault = F.when(blank, BLANK).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(SOUND)
    return stored(rows.select("*", fault.alias("fault"), F.spark_partition_id().cast("long").alias("piece"), F.monotonically_increasing_id().alias("at")), "sorted-turns")


def _first_turns(rows: DataFrame) -> DataFrame:
    """Where each role and text first stands in its conversation, blank ones aside."""
    same = F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("same")
    each = rows.where(F.col("fault") != BLANK).groupBy("conv_id", same, "piece").agg(F.min("at").alias("at"))
    order = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("piece"))
    return each.withColumn("order", order).where("order = 1").select("piece", "at")


_FRAGMENT = "piece long, start long, entry long, exit long, cost long, rank long, audit string, initials string, faults string, open boolean"


def _fragments(rows: DataFrame) -> DataFrame:
    """Audits of the conversations in each piece; those at its borders for every state they may begin and end in."""
    kind = rows.schema["conv_id"].dataType.simpleString()

    def repair(own: pa.Table, firsts: pa.Table) -> pa.Table:
        own = own.sort_by("at")
        conv, at, initials, faults = (own[c].to_pylist() for c in ("conv_id", "at", "initial", "fault"))
        first = set(firsts["at"].to_pylist())
        faults = [REPEATED if f != BLANK and a not in first else f for a, f in zip(at, faults, strict=True)]
        out, start = [], 0
        for end in range(1, len(conv) + 1):
            if end < len(conv) and conv[end] == conv[start]:
                continue
            found, kinds = "".join(faults[start:end]), "".join(initials[start:end])
            border = start == 0 or end == len(conv)
            for entry in range(4) if border else (EMPTY,):
                audits, best = cheapest(kinds, found, entry)
                texts = {state: audits.text(node) for state, (_, node) in best.items()}
                ranks = {state: rank for rank, state in enumerate(sorted(texts, key=texts.get))}
                ends = best if border else [min(best, key=lambda s: (best[s][0] + COSTS["I"] * len(CLOSING[s]), ranks[s]))]
                for state in ends:
                    audit = texts[state] + ("" if border else CLOSING[state])
                    out.append((conv[start], own["piece"][0].as_py(), at[start], entry, state, best[state][0], ranks[state], audit, kinds, found, border))
            start = end
        names = ["conv_id", *(c.split()[0] for c in _FRAGMENT.split(", "))]
        return pa.table(dict(zip(names, zip(*out, strict=True), strict=True)) if out else {n: [] for n in names})

    initial = F.substring("role", 1, 1)
    turns = rows.select("conv_id", "piece", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), "fault").groupBy("piece")
    return stored(turns.cogroup(_first_turns(rows).groupBy("piece")).applyInArrow(repair, f"conv_id {kind}, {_FRAGMENT}"), "audits")


def _chosen(fragments: DataFrame) -> DataFrame:
    """One audit for each conversation and piece."""

    def choose(rows: pa.Table) -> pa.Table:
        pieces: dict[tuple[int, int], dict[int, list[tuple]]] = {}
        for row in sorted(rows.to_pylist(), key=lambda r: r["piece"]):
            pieces.setdefault((row["piece"], row["start"]), {}).setdefault(row["entry"], []).append((row["exit"], row["cost"], row["rank"]))
        ahead = [{state: COSTS["I"] * len(letters) for state, letters in CLOSING.items()}]
        for ways in reversed(list(pieces.values())[1:]):
            ahead.append({entry: min(cost + ahead[-1][state] for state, cost, _ in each) for entry, each in ways.items()})
        out, entry = [], EMPTY
        for (piece, start), ways in pieces.items():
            left = ahead.pop()
            state = min(ways[entry], key=lambda way: (way[1] + left[way[0]], way[2]))[0]
            out.append((piece, start, entry, state, "" if ahead else CLOSING[state]))
            entry = state
        return pa.table(dict(zip(("piece", "start", "entry", "exit", "closing"), zip(*out, strict=True), strict=True)))

    ways = fragments.where("open").select("conv_id", "piece", "start", "entry", "exit", "cost", "rank")
    picked = ways.groupBy("conv_id").applyInArrow(choose, "piece long, start long, entry long, exit long, closing string")
    across = fragments.where("open").join(picked, ["piece", "start", "entry", "exit"]).withColumn("audit", F.concat("audit", "closing"))
    return fragments.where("not open").unionByName(across.select(fragments.columns))


_EDITS = "piece long, step long, edit string, fault string, at long, new_role string"


def _spelled(audits: DataFrame) -> DataFrame:
    """One row for each edit; ``at`` is its turn, null for inserted ones."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, edits = [], []
            for i, row in enumerate(batch.drop_columns("conv_id").to_pylist()):
                state, at = row["entry"], row["start"]
                turns = zip(row["initials"], row["faults"], strict=True)
                for step, edit in enumerate(row["audit"]):
                    initial, fault = ("", SOUND) if edit == "I" else next(turns)
                    if edit == "K":
                        state = KEPT[state, initial]
                    elif edit != "D":
                        state = NEW_TURN[state]
                    edits.append((row["piece"], step, edit, fault, None if edit == "I" else at, NEW_ROLE[state] if edit in "RI" else None))
                    at += edit != "I"
                owners += [i] * len(row["audit"])
                if len(edits) > BATCH_EDITS or i == batch.num_rows - 1:
                    own = batch.column("conv_id").take(pa.array(owners, pa.int64()))
                    yield from pa.Table.from_arrays([own, *map(pa.array, zip(*edits, strict=True))], schema.names).cast(schema).to_batches()
                    owners, edits = [], []

    kind = audits.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("piece", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("at", pa.int64()), ("new_role", pa.string())])
    return audits.select("conv_id", "piece", "start", "entry", "audit", "initials", "faults").mapInArrow(spell, f"conv_id {kind.simpleString()}, {_EDITS}")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation a legal order of turns.

    Turns are taken by number, missing ones first, then by role and text; a null role or text
    counts as one space, and rows with a null id form one conversation. Returns one row for each edit, ordered by
    ``piece`` and ``step`` within a conversation: ``edit`` (K keep, R rerole, D delete, I insert), ``fault`` of the turn (b
    blank, d repeated in the conversation, t cut off before . ! or ?, - none), ``cost``, the number and role that the ``turn`` had
    (``old_role``), and the repaired ``role`` and ``text``, null where deleted. Blank and repeated turns are always deleted.
    """
    rows = _sorted_turns(turns, conv_id, turn, role, text)
    edits = stored(_spelled(_chosen(_fragments(rows))), "edits")
    base = F.element_at(F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair]), F.col("edit"))
    edits = edits.withColumn("cost", base + F.when((F.col("fault") == CUT) & (F.col("edit") != "D"), TRUNCATED).otherwise(0))
    inserted = edits.where("edit = 'I'").select("conv_id", "piece", "step", "edit", "fault", "cost", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("old_role"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    left = F.col("edit") != "D"
    old = rows.select("piece", "at", F.col("turn").cast("long").alias("turn"), F.col("role").alias("old_role"), F.col("text").alias("old_text"))
    others = edits.where("edit <> 'I'").join(old, ["piece", "at"])
    others = others.withColumn("role", F.when(left, F.coalesce("new_role", "old_role"))).withColumn("text", F.when(left, F.col("old_text")))
    return others.select(inserted.columns).unionByName(inserted).withColumnRenamed("conv_id", conv_id)


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self, conv: object):
        self.conv, self.digest, self.audit = conv, hashlib.sha256(), []
        self.faults = dict.fromkeys((BLANK, REPEATED, CUT, SOUND), 0)
        self.cost = self.illegal = self.turns = 0
        self.first = self.turn = self.role = None
        self.begun = False

    def add(self, edit: str, fault: str, cost: int, turn: int | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.faults[fault] += 1
        self.cost += cost
        if edit != "I":
            self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role[:1]
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        faults = (self.faults[f] for f in (BLANK, REPEATED, CUT))
        return self.conv, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def audit_report(edits: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row for each conversation of ``repair_conversations``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the faulty turns, ``illegal`` the neighbours
    whose roles do not follow each other, all before the repair. ``audit`` holds the edits in order, ``repaired_sha256`` is the hash of the repaired turns
    (role:text, one a line). The hash needs a conversation's turns in order, so they pass through one task, a batch at a time.
    """
    kind = edits.schema[conv_id].dataType
    names = [conv_id, *(c.split()[0] for c in _REPORT.split(", "))]
    schema = pa.schema([(conv_id, to_arrow_type(kind)), *((n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, done = None, []
        for batch in batches:
            for conv, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own is None or conv != own.conv:
                    done += [own.row()] if own else []
                    own = _Report(conv)
                own.add(*edit)
            yield from pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema).to_batches()
            done = []
        if own:
            yield from pa.Table.from_pylist([dict(zip(names, own.row(), strict=True))], schema).to_batches()

    ordered = edits.repartition(conv_id).sortWithinPartitions(conv_id, "piece", "step")
    return ordered.select(conv_id, "edit", "fault", "cost", "turn", "old_role", "role", "text").mapInArrow(run, f"{conv_id} {kind.simpleString()}, {_REPORT}")
