"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a table with a value for each bin, and so have the pairs of features that help most. Boosting
goes round the features in turn, fitting a shallow tree on one feature at a time and adding it to that table. A
score is the sum of one value from each table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import WORD, few_texts, fold, labelled_sample, table

SAMPLE_ROWS = 20_000
BINS, PAIR_BINS = 32, 8
CYCLES, PAIR_CYCLES, PAIRS = 150, 60, 6
RATE, LEAST = 0.15, 5
FEATURES = ("words", "word_length", "distinct_words", "letters", "capitals", "digits", "symbols", "symbol_ends",
            "line_words", "distinct_lines", "sentence_ends", "plain_words", "long_words")
_PLAIN = re.compile(r"[^\W\d_]+[.,;:]?\Z")
_SYMBOL = re.compile(r"[^\w\s.,;:'\"()-]")


def features(text: str | None) -> list[float]:
    """Numbers in the order of FEATURES; all 0 for texts without words."""
    text = text or ""
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), sum(map(len, words))
    distinct = set(words)
    plain = {w for w in distinct if _PLAIN.match(w)}
    letters = len(re.findall(r"[^\W\d_]", text))
    symbols = len(_SYMBOL.findall(text))
    lines = [x for x in text.split("\n") if x.strip()]
    return [
        float(np.log(n)), chars / n, len(distinct) / n, letters / chars, sum(map(str.isupper, text)) / max(letters, 1),
        sum(map(str.isdigit, text)) / chars, symbols / chars, sum(not w[-1].isalnum() and w[-1] not in ".,;:" for w in words) / n,
        float(np.log(n / max(len(lines), 1))), len(set(lines)) / max(len(lines), 1), text.count(".") / n,
        sum(w in plain for w in words) / n, sum(len(w) > 20 for w in words) / n,
    ]


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    gain[(left_h < LEAST / 4) | (right_h < LEAST / 4)] = -1
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (-1.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a shallow tree over one feature's bins."""
    gain, cut = _best_cut(g, h) if depth and len(g) > 1 else (-1.0, 0)
    if gain <= 0:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.r_[_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)]


def _pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Values of a tree that cuts one feature, then the other on each side."""
    _, cut = _best_cut(g.sum(1), h.sum(1))
    return np.vstack([np.tile(_tree(a.sum(0), b.sum(0), 1), (len(a), 1)) for a, b in ((g[:cut], h[:cut]), (g[cut:], h[cut:])) if len(a)])


class AdditiveModel:
    """Bin edges, a table for each feature and for each chosen pair, and a constant."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None):
        """Fit to features x and labels y, each row counting by its weight; with one class only, every score is that class."""
        weight = np.ones(len(y)) if weight is None else weight * len(y) / max(weight.sum(), 1e-9)
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if len(x) else []
        self.tables = [np.zeros(BINS) for _ in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        rate = float(np.average(y, weights=weight)) if len(y) else 0.5
        self.constant = float(np.log((rate + 1e-4) / (1 - rate + 1e-4)))
        if len(set(y.tolist())) < 2:
            return
        bins = self._bins(x)
        z = np.full(len(y), self.constant)
        for _ in range(CYCLES):
            for f, b in enumerate(bins.T):
                p = 1 / (1 + np.exp(-z))
                step = RATE * _tree(np.bincount(b, weight * (y - p), BINS), np.bincount(b, weight * p * (1 - p), BINS))
                self.tables[f] += step
                z += step[b]
        coarse = bins * PAIR_BINS // BINS

        def cells(i, j, p):
            at = coarse[:, i] * PAIR_BINS + coarse[:, j]
            shape = (PAIR_BINS, PAIR_BINS)
            return at, np.bincount(at, weight * (y - p), PAIR_BINS**2).reshape(shape), np.bincount(at, weight * p * (1 - p), PAIR_BINS**2).reshape(shape)

        p = 1 / (1 + np.exp(-z))
        gains = {(i, j): (g**2 / (h + 1)).sum() for i, j in combinations(range(len(self.edges)), 2) for _, g, h in [cells(i, j, p)]}
        for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            self.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
        for _ in range(PAIR_CYCLES):
            for pair, values in self.pairs.items():
                at, g, h = cells(*pair, 1 / (1 + np.exp(-z)))
                step = RATE * _pair_tree(g, h)
                values += step
                z += step.ravel()[at]

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.full(len(x), self.constant)
        if self.edges and len(x):
            bins = self._bins(x)
            for values, b in zip(self.tables, bins.T):
                z += values[b]
            for (i, j), values in self.pairs.items():
                z += values[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-z))


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield pd.DataFrame({"y": b["y"], "weight": b["weight"], "x": [features(t) for t in b["text"]]})


def train_quality(docs: DataFrame, labels: DataFrame, train=None, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit to at most `rows` labelled documents; only their features reach the Spark driver.

    Rows weigh as many labels as they stand for, so a score means the same share of good documents at every size.
    """
    sample = labelled_sample(docs, labels, "quality", F.lit(True) if train is None else train, rows)
    found = sample.select("text", "y", "weight").mapInPandas(_measure, "y int, weight double, x array<double>").toPandas().sort_values("x")
    return AdditiveModel(np.array(found["x"].tolist()).reshape(-1, len(FEATURES)), found["y"].to_numpy(float), found["weight"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """docs with a column quality_score added (0 to 1, higher is better)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_texts(batches):
            x = np.array([features(t) for t in b["text"].to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(shared.value.score(x))], [*b.schema.names, "quality_score"])

    added = docs.drop("quality_score").withColumn("quality_score", F.lit(0.0))
    return docs.drop("quality_score").mapInArrow(run, added.schema)


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels whose fold is not held out."""
    docs = table(spark, folder, "documents")
    model = train_quality(docs, table(spark, folder, "labels"), fold("doc_id", 3) != 1)
    score = F.col("quality_score")
    return score_quality(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
