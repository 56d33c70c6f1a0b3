"""Document fingerprints from closed syncmers.

A run of K characters is an anchor when its smallest inner run of S characters lies at either edge. The
choice depends on those K characters alone, so unchanged passages give the same anchors wherever they stand.
A fingerprint keeps the smallest anchor hash of each of 64 bins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgrid.llm.common import mix64, table

K, S, BINS = 12, 5, 64
NEIGHBOURS = 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _runs(codes: np.ndarray, width: int) -> np.ndarray:
    out = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * _STEP + codes[i : i + len(out)]
    return mix64(out)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers; a text shorter than K is one anchor."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if len(codes) < K:
        return np.zeros(min(len(codes), 1), np.int64), _runs(codes, len(codes))[: min(len(codes), 1)]
    inner, span = _runs(codes, S), K - S + 1
    low = inner[: len(inner) - span + 1].copy()
    for i in range(1, span):
        np.minimum(low, inner[i : i + len(low)], out=low)
    at = np.flatnonzero((inner[: len(low)] == low) | (inner[span - 1 :] == low))
    return at, _runs(codes, K)[at]


def fingerprint(text: str | None) -> str:
    """64 bins of four hex digits; 0000 marks a bin without anchors, as all are for null and empty texts."""
    _, hashes = anchors(text or "")
    best = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(best, (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    short = np.where(best == np.iinfo(np.uint64).max, 0, mix64(best) % np.uint64(65535) + np.uint64(1))
    return short.astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of equal bins among those that either fingerprint fills; two empty ones are alike."""
    x, y = (np.frombuffer(bytes.fromhex(f), ">u2") for f in (a, b))
    filled = (x != 0) | (y != 0)
    return float((x == y)[filled].mean()) if filled.any() else 1.0


def edited(text: str, following: str) -> str:
    """text with its last third replaced by as many first characters of the following text."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def with_following(docs: DataFrame) -> DataFrame:
    """Adds following: the text of the next row by descending doc_id; the last row gets the first one's.

    Rows are cut into ranges of ids, so no window holds more than NEIGHBOURS ids; only one row per range, without
    its text, is ordered as a whole. Null texts are empty, and rows that share an id go by text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("range", F.floor(F.col("doc_id") / NEIGHBOURS))
    inside = Window.partitionBy("range").orderBy(F.desc("doc_id"), F.desc("text"))
    heads = rows.groupBy("range").agg(F.max(F.struct("doc_id", "text")).alias("head"))
    order = Window.orderBy(F.desc("range"))
    ranges = rows.select("range").distinct()
    following = ranges.select(
        F.col("range"), F.coalesce(F.lead("range").over(order), F.first("range").over(order)).alias("next"))
    next_head = following.join(heads.select(F.col("range").alias("next"), F.col("head.text").alias("head")), "next")
    joined = rows.withColumn("lead", F.lead("text").over(inside)).join(next_head.drop("next"), "range", "left")
    return joined.select("doc_id", "text", F.coalesce("lead", "head").alias("following"))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for doc, text, following in b.itertuples(index=False):
            changed = edited(text, following)
            own, other, after = fingerprint(text), fingerprint(changed), fingerprint(following)
            digest = hashlib.sha256(changed.encode()).hexdigest()
            out.append((doc, len(text), digest, own, other, likeness(own, other), likeness(own, after)))
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited copy, and how alike they are."""
    return with_following(docs).mapInPandas(
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table, each compared with an edited copy and with the next document."""
    return compare_edits(table(spark, folder, "documents"))
