"""Conversation repair against enumerated edits, on made-up turns."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from revgrid.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"


def _enumerated(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest edits of (role initial, fault) turns, from all edits with up to two insertions at a place."""
    best = None
    options = [("D",) if fault in ("blank", "duplicate") else ("D", "K", "Ru", "Ra") for _, fault in turns]
    gaps = ["", "u", "a", "ua", "au"]
    for ops in itertools.product(*options):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            roles, cost, letters = "", 0, ""
            for i, more in enumerate(inserted):
                roles, cost, letters = roles + more, cost + 5 * len(more), letters + "I" * len(more)
                if i == len(turns):
                    break
                op = ops[i]
                letters += op[0]
                if op == "D":
                    cost += 2
                    continue
                roles += turns[i][0] if op == "K" else op[1]
                cost += (op != "K") + 5 * (turns[i][1] == "truncated")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def _code(turn: tuple[str, str]) -> str:
    return chr(65 + C.ROLES.index(turn[0]) * 4 + C.FAULTS.index(turn[1]))


def test_edits_equal_enumerated_ones():
    rng = random.Random(1)
    kinds = [(r, f) for r in C.ROLES for f in C.FAULTS]
    cases = [[k] for k in kinds] + [rng.choices(kinds[:12], weights=[6, 2, 1, 1] * 3, k=rng.randint(2, 3)) for _ in range(40)]
    got = C.cheapest_edits(["".join(map(_code, c)) for c in cases])
    assert got == [_enumerated(c) for c in cases]


def test_sharing_rules_changes_nothing():
    rng = random.Random(2)
    texts = ["".join(rng.choices("AEIFJM", k=rng.choice((1, 2, 9, 300)))) for _ in range(40)] + ["EEEEEEE", "EI" * 500]
    packed, rules = C.re_pair([np.frombuffer(t.encode(), np.uint8) - 65 for t in texts], 16)
    spell = lambda s: chr(65 + s) if s < 16 else spell(rules[s - 16][0]) + spell(rules[s - 16][1])
    assert ["".join(map(spell, p)) for p in packed] == texts and max(map(len, packed[-1:])) < 20
    assert C.cheapest_edits(texts) == [C.cheapest_edits([t])[0] for t in texts]


@pytest.mark.parametrize("batch", [10_000, 3])
def test_turns_are_read_in_order_and_repaired(spark, batch):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "One."), (2, 1, "assistant", "Zero."), (2, 1, "assistant", "Zero."), (2, 9, "assistant", "Zero."),
        (3, None, "user", "A."), (3, 2, None, "B!"), (3, 3, "assistant", "  "), (3, 4, "assistant", None), (3, 5, "assistant", "open"),
        (None, None, None, None), (None, None, "user", "C."), (None, None, "assistant", "D."),
    ] + [(4, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"{i}.") for i in range(40)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        audits = C.audit_conversations(turns)
        got = {r["conv_id"]: tuple(r)[1:] for r in audits.collect()}
        assert got == {
            1: (0, 0, 0, 0, 0, 0, "KKK"),
            2: (6, 0, 2, 0, 1, 6, "RDRD"),
            3: (0, 2, 0, 1, 4, 7, "KRDDD"),
            None: (0, 1, 0, 0, 1, 4, "DRR"),
            4: (0, 0, 0, 0, 0, 0, "K" * 40),
        }
        repaired = {}
        for r in C.repaired_turns(turns, audits).collect():
            repaired.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert repaired[2] == [(0, "user", "Zero."), (1, "assistant", "One.")]
    assert [t for _, _, t in repaired[4]] == [f"{i}." for i in range(40)]
    for lines in repaired.values():
        assert [p for p, _, _ in lines] == list(range(len(lines)))
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for _, r, _ in lines))


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = C.audit_conversations(turns)
    assert audits.count() == 0 and C.repaired_turns(turns, audits).count() == 0
