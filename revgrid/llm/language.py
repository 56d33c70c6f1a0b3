"""Language of each word by a linear-chain conditional random field, and from that of each document.

A word is described by itself, its first and last letters and its letter trigrams. Learnt transitions carry the
language from word to word, so that short shared words take that of their neighbours in code-switched text. Every
labelled language is learnt from about as many documents; how common it is enters once, at the start of a chain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import fold, table

SAMPLE_ROWS = 2000
LEAST_ROWS = 50
SLOTS = 1 << 16
CHAIN = 32
STEPS = 40
GROUP = 64
CACHED_WORDS = 300_000
UNKNOWN = "und"
_LETTERS = regex.compile(r"\p{L}+")


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, end to end, and where each word's begin."""
    names, starts = [], []
    for w in words:
        starts.append(len(names))
        names.append("w" + w)
        names += ["p" + w[:i] for i in (1, 2, 3)] + ["s" + w[-i:] for i in (1, 2, 3)]
        padded = f"^{w}$"
        names += [padded[i : i + 3] for i in range(len(padded) - 2)]
    codes, distinct = pd.factorize(np.array(names, dtype=object))
    slots = pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False) % np.uint64(SLOTS)
    return slots.astype(np.int64)[codes], np.array(starts, np.int64)


def forward_backward(emission: np.ndarray, transition: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each word's label, and expected transitions, for chains padded at their ends.

    emission is (chains, words, labels) of log scores; real marks the words that are not padding.
    """
    e = np.where(real[..., None], np.exp(emission - emission.max(2, keepdims=True)), 1.0)
    move = np.exp(transition)
    n, length, labels = e.shape
    ahead, behind = np.empty_like(e), np.ones_like(e)
    ahead[:, 0] = e[:, 0] / e[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        step = np.where(real[:, t, None], (ahead[:, t - 1] @ move) * e[:, t], ahead[:, t - 1])
        ahead[:, t] = step / step.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = np.where(real[:, t + 1, None], (e[:, t + 1] * behind[:, t + 1]) @ move.T, 1.0)
        behind[:, t] = step / step.sum(1, keepdims=True)
    posterior = ahead * behind
    posterior /= posterior.sum(2, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(1, length):
        joint = ahead[:, t - 1, :, None] * move * (e[:, t] * behind[:, t])[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True))[real[:, t]].sum(0)
    return posterior, pairs


def _chains(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of each chain (-1 is padding) and the text each chain is from."""
    rows, text_of, at = [], [], 0
    for i, n in enumerate(lengths):
        for a in range(0, n, CHAIN):
            k = min(CHAIN, n - a)
            rows.append(np.r_[np.arange(at + a, at + a + k), np.full(CHAIN - k, -1)])
            text_of.append(i)
        at += n
    return np.array(rows, np.int64).reshape(-1, CHAIN), np.array(text_of, np.int64)


class LanguageModel:
    """Feature weights for each language, transitions between languages, and a score of each at the start of a chain."""

    def __init__(self, labels: list[str], weights: np.ndarray, transition: np.ndarray, start: np.ndarray | None = None):
        self.labels, self.weights, self.transition = labels, weights, transition
        self.start = np.zeros(len(labels)) if start is None else start
        self.known: dict[str, np.ndarray] = {}

    def emissions(self, words: list[str]) -> np.ndarray:
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, list(distinct)
        if new:
            slots, starts = word_features(new)
            self.known.update(zip(new, np.add.reduceat(self.weights[slots], starts)))
        return np.array([self.known[w] for w in distinct])[codes]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language with the largest share of each text's words, and that share."""
        found = [_LETTERS.findall((t or "").lower()) for t in texts]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if not self.labels or not any(found):
            return out
        chains, text_of = _chains(list(map(len, found)))
        real = chains >= 0
        emission = self.emissions([w for f in found for w in f])[chains]
        emission[:, 0] += self.start
        posterior, _ = forward_backward(emission, self.transition, real)
        shares = np.zeros((len(texts), len(self.labels)))
        np.add.at(shares, text_of, (posterior * real[..., None]).sum(1))
        for i, f in enumerate(found):
            if f:
                best = int(shares[i].argmax())
                out[i] = self.labels[best], float(min(1.0, shares[i, best] / len(f)))
        return out


def train_language(texts: list[str], langs: list[str], documents: dict[str, int] | None = None) -> LanguageModel:
    """Fit by gradient steps on the chains' likelihood; a text's words all bear its language.

    documents has the number of documents of each language that the texts were drawn from, by default the texts themselves.
    """
    labels = sorted(set(langs))
    drawn = Counter(langs)
    start = np.log([(documents or drawn)[k] / drawn[k] for k in labels])
    found = [_LETTERS.findall(t.lower()) for t in texts]
    words = [w for f in found for w in f]
    weights, move = np.zeros((SLOTS, len(labels))), np.zeros((len(labels), len(labels)))
    if not words:
        return LanguageModel([], weights, move)
    chains, text_of = _chains(list(map(len, found)))
    real = chains >= 0
    truth = np.eye(len(labels))[np.searchsorted(labels, langs)][text_of]
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    slots, starts = word_features(list(distinct))
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.r_[starts, len(slots)]))
    seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(move, 1e-6)
    observed = np.einsum("ni,nj,n->ij", truth, truth, np.maximum(real.sum(1) - 1, 0))
    for _ in range(STEPS):
        emission = np.add.reduceat(weights[slots], starts)[codes][chains]
        posterior, pairs = forward_backward(emission, move, real)
        error = ((posterior - truth[:, None]) * real[..., None])[real]
        for k in range(len(labels)):
            by_word = np.bincount(codes[chains[real]], error[:, k], len(distinct))
            grad = np.bincount(slots, by_word[owner], SLOTS) / len(words) + 1e-6 * weights[:, k]
            seen_w[:, k] += grad**2
            weights[:, k] -= 0.2 * grad / np.sqrt(seen_w[:, k])
        grad = (pairs - observed) / len(words) + 1e-2 * move
        seen_m += grad**2
        move -= 0.2 * grad / np.sqrt(seen_m)
    return LanguageModel(labels, weights, move, start)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score for each row of docs; texts that are null or without letters are `und` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.labels, model.weights, model.transition, model.start))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = LanguageModel(*shared.value)
        for b in batches:
            for a in range(0, len(b), GROUP):
                part = b.iloc[a : a + GROUP]
                found = local.predict(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id long, lang_pred string, score double")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from documents outside the held-out fold.

    About SAMPLE_ROWS documents are drawn, as many of each language, or LEAST_ROWS of each if there are many
    languages; a language with fewer is taken whole.
    """
    docs = table(spark, folder, "documents")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold("doc_id", 4) != 2))
    documents = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = max(LEAST_ROWS, SAMPLE_ROWS // max(len(documents), 1))
    shares = spark.createDataFrame([(k, rows / n) for k, n in documents.items()], "lang string, share double")
    drawn = F.xxhash64("doc_id") / 2.0**64 + 0.5 < F.col("share")
    sample = known.join(F.broadcast(shares), "lang").where(drawn).select("text", "lang").orderBy("text", "lang").collect()
    found = identify(docs, train_language([r.text for r in sample], [r.lang for r in sample], documents))
    return found.withColumn("held_out", fold("doc_id", 4) == 2).select("doc_id", "held_out", "lang_pred", "score")
