"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant
turns. Each turn becomes one symbol: its role and its fault. A batch of symbol sequences is compressed
by Re-Pair into one grammar, and every rule gets one transfer matrix: the cheapest edits, with their
letters, that lead from each state of the sound pattern to each other one over the turns the rule
stands for. Matrices are built bottom-up, once per rule, and shared by all conversations of the batch.

Texts are not needed for any of that. They are read once more, in order, to apply the edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgrid.llm.common import stored

ROLES, FAULTS = "sua?", ("", "truncated", "blank", "duplicate")
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: Rules of one batch's grammar, most frequent pairs first. Fewer make it slower, not different.
MAX_RULES = 400

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_ENDS = (0, 3)
_STATES = range(4)
Matrix = list[list[tuple[int, str] | None]]


def _product(x: Matrix, y: Matrix) -> Matrix:
    """Cheapest way through x and then y; of equally cheap ones, the least letters.

    Equally cheap edits of the same turns are never prefixes of each other, so their order survives
    whatever follows.
    """
    out: Matrix = []
    for row in x:
        ways = [(k, way) for k, way in enumerate(row) if way]
        out.append([
            min(((c + y[k][j][0], letters + y[k][j][1]) for k, (c, letters) in ways if y[k][j]), default=None) for j in _STATES
        ])
    return out


def _matrix(steps: list[tuple[int, int, int, str]]) -> Matrix:
    out: Matrix = [[None] * 4 for _ in _STATES]
    for i, j, cost, letter in steps:
        out[i][j] = min(filter(None, (out[i][j], (cost, letter))))
    return out


def _insertions() -> Matrix:
    """Any number of inserted turns."""
    one = _matrix([(i, i, 0, "") for i in _STATES] + [(i, j, INSERT, "I") for role in "ua" for i, j in _NEXT[role].items()])
    two = _product(one, one)
    return _product(two, two)


_INSERTED = _insertions()


def _turn(symbol: int) -> Matrix:
    """Insertions, then one turn kept, relabelled or deleted."""
    role, fault = ROLES[symbol // 4], FAULTS[symbol % 4]
    steps = [(i, i, DELETE, "D") for i in _STATES]
    if fault in ("", "truncated"):
        extra = UNFINISHED if fault else 0
        steps += [(i, j, extra, "K") for i, j in _NEXT.get(role, {}).items()]
        steps += [(i, j, extra + RELABEL, "R") for to in "ua" for i, j in _NEXT[to].items()]
    return _product(_INSERTED, _matrix(steps))


def re_pair(sequences: list[np.ndarray], symbols: int, max_rules: int = MAX_RULES) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """The sequences with frequent neighbours replaced by new symbols, and the pair behind each new symbol."""
    flat = np.concatenate([np.append(s, -1) for s in sequences]).astype(np.int64) if sequences else np.zeros(0, np.int64)
    rules: list[tuple[int, int]] = []
    while len(rules) < max_rules and len(flat) > 1:
        whole = (flat[:-1] >= 0) & (flat[1:] >= 0)
        pairs, counts = np.unique((flat[:-1] << 32 | flat[1:])[whole], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        a, b = (int(x) for x in divmod(int(pairs[counts.argmax()]), 1 << 32))
        at = np.flatnonzero((flat[:-1] == a) & (flat[1:] == b))
        if a == b and len(at):
            # In a run of equal symbols, every second pair.
            run = np.cumsum(np.r_[True, np.diff(at) > 1])
            first = at[np.r_[True, np.diff(run) > 0]]
            at = at[(at - first[run - 1]) % 2 == 0]
        flat[at] = symbols + len(rules)
        flat = np.delete(flat, at + 1)
        rules.append((a, b))
    return np.split(flat[flat >= 0], np.cumsum(np.diff(np.r_[-1, np.flatnonzero(flat < 0)]) - 1)[:-1]) if sequences else [], rules


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and letters of the cheapest edits of each sequence of turn symbols.

    K keeps a turn, R gives it the role due at its place, D deletes it, and I inserts the turn due.
    """
    codes, distinct = pd.factorize(np.array(sequences, dtype=object))
    packed, rules = re_pair([np.frombuffer(s.encode(), np.uint8) - ord("A") for s in distinct], 16)
    matrices = [_turn(s) for s in range(16)]
    for a, b in rules:
        matrices.append(_product(matrices[a], matrices[b]))
    best = []
    for symbols in packed:
        level = [matrices[s] for s in symbols] + [_INSERTED]
        while len(level) > 1:
            level = [_product(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        best.append(min(level[0][0][end] for end in _ENDS if level[0][0][end]))
    return [best[c] for c in codes]


def _read(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and what orders the turns of a conversation."""
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        filled("role").alias("role"), filled("text").alias("text"))
    return rows.select("*", F.substring("text", 1, 32).alias("head"), F.xxhash64("conv_id", "role", "text").alias("key_a"),
                       F.xxhash64("text", "role", "conv_id", F.lit(1)).alias("key_b"))


_ORDER = ("turn", "role", "head", "key_a", "key_b")


def _fault(first_turn: Column) -> Column:
    return F.when(F.col("blank"), F.lit(2)).when(~F.col("turn").eqNullSafe(first_turn), F.lit(3)).when(F.col("open"), F.lit(1)).otherwise(F.lit(0))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation and batch: its symbols and turns so far, in order."""
    part = TaskContext.get().partitionId()
    for n, b in enumerate(batches):
        if not len(b):
            continue
        # Further copies of a row within its turn are duplicates of it, unless they are blank anyway.
        again = b["role_code"] * 4 + np.where(b["fault"] == 2, 2, 3)
        once = (b["role_code"] * 4 + b["fault"]).to_numpy()
        symbols = [chr(65 + s) + chr(65 + t) * int(k - 1) for s, t, k in zip(once, again, b["copies"])]
        rows = b.assign(symbols=symbols, turns=b["turn"])
        grouped = rows.groupby("conv_id", dropna=False, sort=False)
        yield grouped.agg(
            symbols=("symbols", "".join), low=("turn", "min"), high=("turn", "max"), turns=("turns", "nunique"),
        ).reset_index().assign(part=part, batch=n)[["conv_id", "part", "batch", "symbols", "low", "high", "turns"]]


def _audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        edits = cheapest_edits(list(b["symbols"]))
        counts = {f: [sum(map(s.count, (chr(65 + r * 4 + i) for r in range(4)))) for s in b["symbols"]] for i, f in enumerate(FAULTS) if f}
        initials = [s.translate(_INITIAL) for s in b["symbols"]]
        illegal = [max(len(s) - 1, 0) - sum(s[i : i + 2] in ("su", "ua", "au") for i in range(len(s) - 1)) for s in initials]
        yield pd.DataFrame({"conv_id": b["conv_id"], "gaps": b["gaps"], **{f: counts[f] for f in ("blank", "duplicate", "truncated")},
                            "illegal": illegal, "cost": [c for c, _ in edits], "audit": [a for _, a in edits]})


_INITIAL = {65 + i: ROLES[i // 4] for i in range(16)}


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of turns (conv_id, turn, role, text): gaps, blank, duplicate, truncated, illegal, cost, audit.

    Turns are taken by number, unnumbered ones first; rows of one turn by role, then text. Null roles and
    texts read as one space, and a null conv_id is a conversation of its own. `gaps` counts the missing
    turn numbers and `illegal` the neighbours that no sound conversation has. A turn's first fault counts:
    blank, duplicate (role and text came before) or truncated (no closing mark). Blank and duplicate turns
    must go; a truncated one that stays costs extra. `audit` holds the letters of the cheapest edits, in
    order. Empty tables give no rows; further columns are ignored.
    """
    seen = r"[^\x20\x09-\x0D]"
    facts = _read(turns).select(
        "conv_id", *_ORDER, (~F.col("text").rlike(seen)).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"))
    # Equal rows of a turn become one, however many there are, before anything is sorted.
    facts = stored(facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies")))
    firsts = facts.groupBy("key_a", "key_b").agg(F.min(F.struct("turn")).alias("first"))
    role_code = F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), F.substring("role", 1, 1)), F.lit(0)), F.lit(4)) - 1
    role_code = F.when(F.col("role") == "", F.lit(3)).otherwise(role_code)
    marked = facts.join(firsts, ["key_a", "key_b"]).select(
        "conv_id", *_ORDER, role_code.alias("role_code"), _fault(F.col("first.turn")).alias("fault"), "copies")
    ordered = marked.repartitionByRange("conv_id", *_ORDER).sortWithinPartitions("conv_id", *_ORDER)
    pieces = ordered.select("conv_id", "turn", "role_code", "fault", "copies").mapInPandas(
        _pieces, "conv_id long, part int, batch int, symbols string, low long, high long, turns long")
    inner = F.struct("part", "batch", "symbols", "low", "high", "turns")
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(inner)).alias("p"), F.min("low").alias("low"), F.max("high").alias("high"))
    # A turn number that two neighbouring pieces share is one turn.
    shared = F.zip_with(F.slice("p.high", F.lit(1), F.size("p") - 1), F.slice("p.low", F.lit(2), F.size("p")), lambda a, b: (a == b).cast("long"))
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda a, n: a + F.coalesce(n, F.lit(0)))
    count = total(F.col("p.turns")) - total(shared)
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - count, F.lit(0))
    return whole.select("conv_id", F.array_join("p.symbols", "").alias("symbols"), gaps.alias("gaps")).mapInPandas(
        _audited, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each conversation's letters, which come first, to its turns."""
    conv, letters, at, last, place, out = None, "", 0, "", 0, []

    def put(role: str, text: str) -> None:
        nonlocal last, place
        out.append((conv, place, role, text))
        last, place = role, place + 1

    def due() -> str:
        return "assistant" if last[:1] == "u" else "user"

    def insert() -> None:
        nonlocal at
        while letters[at : at + 1] == "I":
            put(due(), "")
            at += 1

    for b in batches:
        for conv_id, audit, role, text in zip(b["conv_id"], b["audit"], b["role"], b["text"]):
            if audit is not None:
                insert()
                conv, letters, at, last, place = conv_id, audit, 0, "", 0
                continue
            insert()
            if letters[at] != "D":
                put(role if letters[at] == "K" else due(), text)
            at += 1
        yield _frame(out)
        out.clear()
    insert()
    yield _frame(out)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "place", "role", "text"]).astype({"conv_id": "Int64"})


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that the audited edits leave, inserted ones with empty text.

    A conversation's turns follow each other in one partition, in order. They pass through one at a time,
    so a very long conversation needs no more memory than its letters.
    """
    nothing = lambda kind, *names: [F.lit(None).cast(kind).alias(n) for n in names]
    heads = audits.select("conv_id", "audit", *nothing("long", "turn", "key_a", "key_b"), *nothing("string", "role", "text", "head"))
    rows = _read(turns).withColumn("audit", F.lit(None).cast("string"))
    together = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
    return together.select("conv_id", "audit", "role", "text").mapInPandas(_edited, "conv_id long, place long, role string, text string")
