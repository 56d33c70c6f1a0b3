"""Source divergence against a plain count of small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revgrid.llm import divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _plain(docs, at_least, top):
    held, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        held[lang, source].update(words)
        seen[lang].update(set(words))
    out = set()
    for lang in {k[0] for k in held}:
        kept = [t for t, n in seen[lang].items() if n >= at_least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        sources = {s: share(c) for (l, s), c in held.items() if l == lang}
        whole = share(sum((c for (l, _), c in held.items() if l == lang), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in sources.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), o.encode()) for o, q in sources.items() if o != s]
            terms = [(-f(p[t], whole[t]), t.encode()) for t in kept if held[lang, s][t] and p[t] > whole[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(rows, 1)}
    return out


@pytest.mark.parametrize("bytes_at_once, runs_at_once", [(D.BYTES_AT_ONCE, D.RUNS_AT_ONCE), (300, 50)])
def test_equals_a_plain_count(spark, monkeypatch, bytes_at_once, runs_at_once):
    monkeypatch.setattr(D, "BYTES_AT_ONCE", bytes_at_once)
    monkeypatch.setattr(D, "RUNS_AT_ONCE", runs_at_once)
    rng = random.Random(4)
    words = ["a", "The", "THE", "eightlet", "ninelette", "sixteenletterses", "seventeenletterss", "é", "Éa", "日本語" * 9, "日本語" * 9 + "x", "x" * 70] + [
        "".join(rng.choices("abcdé", k=rng.randint(1, 20))) for _ in range(60)]
    docs = [(rng.choice(("en", "de", None)), rng.choice(("s0", "s0", "s1", "S2", "", None)), " 1,".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(150)]
    docs += [("fr", "s1", "Une phrase"), ("fr", "s9", None), ("xx", "only", "\x00 . 12"), ("en", "mute", "..."), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, count long, item string")
    got = [tuple(r) for r in D.source_divergence(table, 3, 4).collect()]
    assert set(got) == _plain(docs, 3, 4) and len(got) == len(set(got))
    assert D.source_divergence(table.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    count, total = 5 * 10**15 + 7, 9 * 10**15 + 1
    assert D.shares(np.array([count, total, 1]), total).tolist() == [1 + 10**9 * c // total for c in (count, total, 1)]
