"""Encoding compared with the tokenizers library on the same vocabulary."""

from __future__ import annotations

import gc
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from revgrid.llm.tokens import Automaton, decode_documents, encode_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_and_text_as_the_library(path):
    rng = random.Random(1)
    letters = "aaaabcdeeehillmnoprsstué'1 -!"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(2000)]
    texts += ["ΣΑΣ İstanbul 日本語 😀😀 <|endoftext|>x", "a\x00b\x1cc", "z" * 500, "é é", "don't we'll"]
    library, own = Tokenizer.from_file(path), Automaton(json.load(open(path, encoding="utf-8")))
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_null_empty_and_no_rows(spark, path):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "hello hello", 5)], "doc_id long, text string, ids long")
    got = decode_documents(encode_documents(docs, path), path).collect()
    assert sorted((r.doc_id, len(r.ids), r.decoded) for r in got) == [(1, 0, ""), (2, 0, ""), (2, 2, "hello</w> hello</w>")]
    assert encode_documents(docs.limit(0), path).count() == 0


def test_a_worker_keeps_no_automaton_after_its_task(spark, path):
    def kept(batches):
        for b in batches:
            yield b.assign(id=sum(isinstance(x, Automaton) for x in gc.get_objects()))

    docs = spark.range(0, 32, 1, 16).selectExpr("id AS doc_id", "'some words' AS text")
    assert encode_documents(docs, path).count() == 32
    assert spark.range(0, 32, 1, 16).mapInPandas(kept, "id long").groupBy().max("id").first()[0] == 0
