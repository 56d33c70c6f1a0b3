"""Toxic documents by multiple-instance learning.

Only documents carry labels, but one bad sentence makes a document toxic. Each sentence gets a probability from its
words, and noisy-or joins them: a document is clean only if all its sentences are. Training goes through that
formula, so the model also tells which sentences offend. A sentence without any learnt word has probability 0, so
length alone makes no text toxic. A leak, learnt too and left out of scores, stands for
labels that no sentence explains.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import fold, labelled_sample, table

SAMPLE_ROWS = 4000
STEPS = 400
RARE = 3
LASSO = 1e-4
BIAS = -9.0
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]*")
_LETTERS = re.compile(r"[^\W\d_]+")


def sentences(text: str) -> list[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-case words of each sentence that has any."""
    found = ((m.start(), m.end(), set(_LETTERS.findall(m.group().lower()))) for m in _SENTENCE.finditer(text))
    return [s for s in found if s[2]]


class SentenceModel:
    """Word weights and a bias; a sentence's probability is logistic in their sum, and 0 without learnt words."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def offending(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence."""
        known = self.weights
        found = ((a, b, words & known.keys()) for a, b, words in sentences(text or ""))
        return [(a, b, 1 / (1 + np.exp(-self.bias - sum(known[w] for w in learnt))) if learnt else 0.0) for a, b, learnt in found]

    def score(self, text: str | None) -> float:
        clean = 1.0
        for _, _, p in self.offending(text):
            clean *= 1 - p
        return float(1 - clean)


def _surprise(toxic: int, n: int, share: float) -> float:
    """How unlikely by chance it is, as a log, that so many of a word's n documents are toxic."""
    seen = toxic / n
    if seen <= share:
        return 0.0
    return n * (seen * np.log(seen / share) + ((1 - seen) * np.log((1 - seen) / (1 - share)) if seen < 1 else 0.0))


def train(texts: list[str | None], toxic: list[int]) -> SentenceModel:
    """Fit by proximal gradient steps on the noisy-or likelihood, over words too common in toxic
    documents for chance; a lasso drops those that add nothing.

    Both classes weigh the same. Without labels of both classes the model calls everything clean.
    """
    bags = [[s[2] for s in sentences(t or "")] for t in texts]
    y = np.array([int(bool(v)) for v, b in zip(toxic, bags) if b])
    bags = [b for b in bags if b]
    if len(set(y.tolist())) < 2:
        return SentenceModel({}, -40.0)
    spread = Counter(w for b in bags for w in set().union(*b))
    in_toxic = Counter(w for b, v in zip(bags, y) if v for w in set().union(*b))
    telling = (w for w, n in spread.items() if n >= RARE and _surprise(in_toxic[w], n, y.mean()) > np.log(len(spread)) + 3)
    vocabulary = {w: i for i, w in enumerate(sorted(telling))}
    doc_of, sentence_of, word_of = [], [], []
    for d, b in enumerate(bags):
        for words in b:
            ids = [vocabulary[w] for w in words if w in vocabulary]
            if not ids:
                continue
            word_of += ids
            sentence_of += [len(doc_of)] * len(ids)
            doc_of.append(d)
    doc, sent, word = (np.array(v, np.int64) for v in (doc_of, sentence_of, word_of))
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    w = np.zeros(len(vocabulary))
    seen = np.full(len(vocabulary), 1e-16)
    leak = 0.5
    for step in range(STEPS):
        z = BIAS + np.bincount(sent, w[word], len(doc))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        log_clean = np.bincount(doc, np.log1p(-p + 1e-13), len(y))
        clean = np.exp(log_clean) * (1 - leak)
        leak = float((share * y * leak / np.maximum(1 - clean, 1e-12)).sum())
        slope = np.where(y[doc] == 1, -clean[doc] / np.maximum(1 - clean[doc], 1e-9) * p, p) * share[doc]
        grad = np.bincount(word, slope[sent], len(w))
        seen += grad**2
        rate = 0.3 / np.sqrt(seen)
        w = w - rate * grad
        if step > STEPS // 4:
            w = np.maximum(w - rate * LASSO, 0)
    kept = {t: float(w[i]) for t, i in vocabulary.items() if w[i]}
    return SentenceModel(kept, BIAS)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """doc_id, score, predicted, worst_start, worst_end for each row of docs; texts without words score 0.

    worst_start and worst_end bound the most offending sentence in code points.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = SentenceModel(*shared.value)
        for b in batches:
            rows = []
            for doc, text in zip(b["doc_id"], b["text"]):
                found = local.offending(text)
                a, z, _ = max(found, key=lambda s: s[2], default=(0, 0, 0.0))
                score = float(1 - np.prod([1 - p for _, _, p in found])) if found else 0.0
                rows.append((doc, score, int(score >= 0.5), a, z))
            yield pd.DataFrame(rows, columns=["doc_id", "score", "predicted", "worst_start", "worst_end"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id long, score double, predicted int, worst_start int, worst_end int")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels (at most SAMPLE_ROWS texts)."""
    docs = table(spark, folder, "documents")
    sample = labelled_sample(docs, table(spark, folder, "labels"), "toxic", fold("doc_id", 5) != 0, SAMPLE_ROWS).collect()
    scored = score_toxicity(docs, train([r.text for r in sample], [r.y for r in sample]))
    return scored.withColumn("held_out", fold("doc_id", 5) == 0).select("doc_id", "held_out", "score", "predicted", "worst_start", "worst_end")
