"""Trained models and searches: held-out accuracy, recall against brute force, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from revgrid.llm import language, neighbours, pages, quality, toxicity


def _sentences(rng, n, extra=()):
    words = [f"{a}{b}" for a in ("ra", "to", "mi", "su") for b in ("len", "dor", "kat", "bis", "nop")]
    out = [" ".join(rng.choices(words, k=8)) for _ in range(n)]
    for w in extra:
        out[rng.randrange(n)] += " " + w
    return ". ".join(out) + "."


def test_toxic_sentence_is_found():
    """The insults are made up for the test."""
    rng = random.Random(2)
    toxic = [_sentences(rng, rng.randint(2, 40), [rng.choice(("zorkhead", "blimface"))]) for _ in range(80)]
    clean = [_sentences(rng, rng.randint(2, 40)) for _ in range(200)]
    model = toxicity.train(toxic[:60] + clean[:150], [1] * 60 + [0] * 150)
    assert all(model.score(t) >= 0.5 for t in toxic[60:]) and all(model.score(t) < 0.5 for t in clean[150:])
    a, b, _ = max(model.offending(toxic[70]), key=lambda s: s[2])
    assert "zorkhead" in toxic[70][a:b] or "blimface" in toxic[70][a:b]
    assert model.score(None) == model.score("") == 0.0
    assert model.score(_sentences(rng, 20_000)) < 0.5


def test_quality_tables_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9
    assert quality.features(None) == quality.features(" \n") == [0.0] * len(quality.FEATURES)


def test_quality_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "Some plain words.", 0.5), (1, None, None)], "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(1, 1), (None, 0), (1, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels))
    assert scored.columns == docs.columns and scored.count() == 2


def test_quality_score_does_not_depend_on_the_sample_size(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'Some plain words.' AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality")
    for rows in (2000, 60):
        model = quality.train_quality(docs, labels, rows=rows)
        assert model.score(np.array([quality.features("Some plain words.")]))[0] == pytest.approx(0.9, abs=0.01)


def test_language_and_code_switching(spark):
    """Two made-up languages."""
    rng = random.Random(3)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    xx, yy = ("ka", "lu", "mo"), ("sch", "ei", "ung")
    model = language.train_language([make(xx) for _ in range(30)] + [make(yy) for _ in range(30)], ["xx"] * 30 + ["yy"] * 30)
    found = model.predict([make(xx), make(yy), make(xx) + " " + make(yy), "12 !", None])
    assert [f[0] for f in found[:2]] == ["xx", "yy"] and 0.4 < found[2][1] < 0.6
    assert found[3:] == [("und", 0.0)] * 2
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert language.identify(docs, model).first().lang_pred == "und"


def test_rare_language_is_learnt(spark, scratch):
    """Two made-up languages; only 12 of 24,000 documents are in the second."""
    rng = random.Random(6)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(12))
    rows = [(i, make(("sch", "ei", "ung")), "yy") if i % 2000 == 7 else (i, make(("ka", "lu", "mo")), "xx") for i in range(24_000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.lang_pred for r in language.identify_documents(spark, scratch).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 24))
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [None] * 24), (9400, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect()
    assert {r.query_id for r in got} == set(range(0, 3000, 100))
    right = 0
    for q in range(0, 3000, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(len(x)), d)) if i != q][:10]
        right += len(set(best) & {r.vec_id for r in got if r.query_id == q})
    assert right / 300 >= 0.9
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_neighbours_recall_where_pivots_tell_little():
    """A full batch of vectors without structure."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(10_000, 64))
    asked = np.arange(0, len(x), 200)
    batch = pd.DataFrame({"vec_id": np.arange(len(x)), "vector": list(x)})
    got = pd.concat(neighbours._search(x[1 : neighbours.PIVOTS + 1], asked, x[asked], 10)(iter([batch])))
    right = 0
    for q in asked:
        best = np.argsort(((x - x[q]) ** 2).sum(1))[1:11]
        right += len(set(best) & set(got.vec_id[got.query_id == q]))
    assert right / (10 * len(asked)) >= 0.9


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a>Home</a></nav><article><h1>T</h1><p>One<br>two <b>th</b>ree<p>Four</article><div class='comments'><p>Hi</div>", "T\n\nOne two three\n\nFour"),
    ("<div class=ad>Buy</div><p>" + "long text " * 30 + "</p><p>" + "more text " * 30 + "</p><footer>c", ("long text " * 30).strip() + "\n\n" + ("more text " * 30).strip()),
])
def test_main_text(page, text):
    assert pages.main_text(page) == text


def test_long_block_does_not_end_the_article():
    blocks = ["short text " * 18] * 6 + ["long text " * 650] + ["short text " * 18] * 6
    menu = "".join(f"<li>Item {i}</li>" for i in range(40))
    page = f"<ul>{menu}</ul>" + "".join(f"<p>{b}</p>" for b in blocks) + f"<ul>{menu}</ul>"
    found = pages.main_text(page).split("\n\n")
    assert [b for b in found if "text" in b] == [b.strip() for b in blocks] and len(found) <= len(blocks) + 2


def test_article_tag_on_a_teaser_does_not_replace_the_text():
    blocks = ["story text " * 30] * 5
    page = "".join(f"<p>{b}</p>" for b in blocks) + "<nav>" + "<p>Link</p>" * 9 + "</nav><article>Next story</article>"
    assert pages.main_text(page) == "\n\n".join(b.strip() for b in blocks)
