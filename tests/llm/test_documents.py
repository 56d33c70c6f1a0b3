"""Operators on document texts against brute-force versions over small built rows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from revgrid.llm import repeats
from revgrid.llm.common import TEXTS_AT_ONCE, WORD, few_texts, hashed_words
from revgrid.llm.fingerprints import compare_edits, edited, fingerprint, likeness
from revgrid.llm.mixing import draw_blocks, mix_sources, mixed_documents, source_targets
from revgrid.llm.near_duplicates import near_duplicates
from revgrid.llm.pages import extract_text, main_text
from revgrid.llm.repeats import repeat_digests, without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string"


def _texts() -> list[tuple[int, str | None]]:
    """Made-up texts: fresh ones, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    fresh = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=45))
    rows = fresh + fresh[:8] + [passage + "\n" + t for t in fresh[10:20]] + ["again " * 90, "a b", "A B", "", None, " \t\n"]
    for t in fresh[20:40]:
        near = t.split(" ")
        near[rng.randrange(len(near))] = "changed"
        rows.append(" ".join(near))
    rng.shuffle(rows)
    return list(enumerate(rows, start=3))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else "ab"[i % 3 == 0], 0, "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def _groups(texts, width: int, percent: int) -> dict[int, tuple[int, int, bool]]:
    """Set size, smallest reachable id and kept of each text, from all pairs."""
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").lower())
        k = min(width, len(w))
        sets[i] = {tuple(w[a : a + k]) for a in range(len(w) - k + 1)} if w else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    group = {i: i for i in sets}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_words_are_hashed_as_they_are(texts):
    huge = "x" * 3_000_000
    rows = [t for _, t in texts] + [huge, huge + "y", " \x0b" + huge, "É é\u00a0é", "e E"]
    words = [WORD.findall(t or "") for t in rows]
    for fold in (False, True):
        hashes, counts = hashed_words(pa.array(rows), fold)
        assert counts.tolist() == [len(w) for w in words]
        lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        flat = [w.translate(lower) if fold else w for t in words for w in t]
        assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_batches_are_worked_on_in_small_parts():
    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(2 * TEXTS_AT_ONCE + 1)]})
    parts = list(few_texts(iter([batch, batch.slice(0, 0)])))
    assert [p.num_rows for p in parts] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
    assert pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist()


def test_windows_of_many_texts_take_little_memory():
    """A task that posts the windows of a large batch holds those of few texts."""
    words = random.Random(5).choices([f"w{i}" for i in range(9000)], k=2_000_000)
    texts = [" ".join(words[i : i + 400]) for i in range(0, len(words), 400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    size = sum(map(len, texts))
    none = np.zeros(0, np.int64)
    tracemalloc.start()
    try:
        posted = sum(b.num_rows for b in repeats._posted(20, none, none, none, none)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert posted and peak < 6 * size


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == _groups(texts, 3, 85)


def test_copies_at_every_distance_match_all_pairs(spark):
    """Made-up copies of one text with up to 12 changed words: many sit just below the threshold."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    texts = []
    for i in range(220):
        copy = list(base)
        for _ in range(rng.randrange(13)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(60)}"
        texts.append((i, " ".join(copy[rng.randrange(9) :])))
    rng.shuffle(texts)
    rows = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 85)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows.collect()}
    expected = _groups(texts, 3, 85)
    assert got == expected
    assert 10 < sum(kept for _, _, kept in expected.values()) < 200


@pytest.mark.parametrize("sample, frequent", [(64, 16), (1, 3)])
def test_repeats_match_a_scan_in_order(docs, texts, monkeypatch, sample, frequent):
    """The second case takes prefixes and windows found three times as very frequent ones."""
    monkeypatch.setattr(repeats, "SAMPLE", sample)
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    seen, expected = set(), {}
    for i, t in texts:
        w = WORD.findall(t or "")
        gone = set()
        for a in range(len(w) - 19):
            window = tuple(w[a : a + 20])
            if window in seen:
                gone.update(range(a, a + 20))
            seen.add(window)
        kept = " ".join(x for a, x in enumerate(w) if a not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeat_digests(docs).collect()}
    assert got == expected
    cut = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert {i: len(WORD.findall(t or "")) for i, t in cut.items()} == {i: e[0] - e[1] for i, e in expected.items()}


def test_mix_comes_near_its_targets(docs):
    rows = mix_sources(docs).collect()
    assert rows and sorted(rows) == sorted(mix_sources(docs).collect())
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    by_source = {}
    for r in rows:
        taken, _ = by_source.get((r.source_size, r.target), (0, 0))
        by_source[r.source_size, r.target] = taken + r.taken, 0
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(s for s, _ in by_source))
    assert all(abs(taken - target) <= 130 for (_, target), (taken, _) in by_source.items())


def test_drawn_blocks_are_never_broadcast(docs):
    """The few rows that deal the slots stand for every block of the corpus."""
    _, pieces = draw_blocks(docs)
    assert pieces.collect()
    plan = pieces._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin [source_no" in plan


def test_mixed_texts_hold_the_words_taken(spark, docs):
    again = spark.createDataFrame([(3, None, "en", "a", 0, "clash", "clash")], SCHEMA)
    rows = docs.union(again).withColumnRenamed("component_id", "pieces")
    taken = {r.doc_id: r.taken for r in mix_sources(rows).where("taken > 0").collect()}
    mixed = mixed_documents(rows)
    assert mixed.columns == rows.columns
    assert {r.doc_id: len(WORD.findall(r.text)) for r in mixed.collect()} == taken


def test_targets_share_the_excess():
    assert source_targets([100, 100, 100]) == pytest.approx([200, 250 / 3, 500 / 3])
    assert source_targets([0, 0]) == [0, 0]
    assert source_targets([]) == []


def test_fingerprints_follow_the_next_document(docs, texts):
    order = sorted(texts, key=lambda r: -r[0])
    following = {i: order[(k + 1) % len(order)][1] or "" for k, (i, _) in enumerate(order)}
    got = {r.doc_id: r for r in compare_edits(docs).collect()}
    for i, t in texts:
        changed = edited(t or "", following[i])
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[i].near_edited == likeness(fingerprint(t), fingerprint(changed))
    assert likeness(fingerprint(""), fingerprint(None)) == 1.0
    long = [r for r in got.values() if r.n_chars > 600 and len(following[r.doc_id]) > r.n_chars]
    assert all(r.near_edited > 0.2 for r in long)


@pytest.mark.parametrize("operator", [near_duplicates, repeat_digests, mix_sources, compare_edits, without_repeats])
def test_empty_and_repeated_rows(spark, docs, operator):
    assert operator(docs.limit(0)).count() == 0
    assert operator(docs.union(docs)).count() == 2 * docs.count()


@pytest.mark.parametrize("page, text", [
    ("<p class=ad>Buy<p>Body text", "Body text"),
    ("<ul><li class=menu>Home<li>About</ul><p>Real text here</p>", "About\n\nReal text here"),
    ("<head><title>Name</title><p>Body", "Body"),
    ("<table><tr><td class=ad>Buy<td>Cell</table>End", "Cell\n\nEnd"),
    ("<article><p class='market share'>Kept</p><p class='ad banner'>Buy</p></article>", "Kept"),
    ("<div class='post has-sidebar'><p>Kept</p></div>", "Kept"),
    ("<p title=it's>Plain</p>", "Plain"),
    ("<p title='a > b'>Plain <b>text", "Plain text"),
])
def test_page_text_with_left_out_end_tags_and_loose_names(page, text):
    assert main_text(page) == text


def test_every_page_has_a_row(spark):
    long = "<p>" + "word " * 100_000
    rows = [(1, "u", "<p>A &amp; b", "x"), (1, "u", "<p>A &amp; b", "x"), (2, None, None, "y"), (3, "v", "", None), (4, "w", long, "z")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect())
    assert got == [(1, "A & b", 5), (1, "A & b", 5), (2, "", 0), (3, "", 0), (4, ("word " * 100_000).strip(), 499_999)]
    assert extract_text(pages.limit(0)).collect() == []
