"""Helpers shared by the training-data operators: table reads, words, stored results, label samples."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.sources.storage import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Texts worked on in one go.
TEXTS_AT_ONCE = 500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_col: str, folds: int):
    """Stable fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most TEXTS_AT_ONCE at a time, so that a task holds what it makes of few texts.

    At the end, Arrow's spare memory goes back to the system; the worker process outlives the task.
    """
    b = None
    for b in batches:
        for i in range(0, b.num_rows, TEXTS_AT_ONCE):
            yield b.slice(i, TEXTS_AT_ONCE)
    del b
    pa.default_memory_pool().release_unused()


def with_texts(b: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
    """The rows with other texts, and n_chars to match."""
    for name, values in (("text", texts), ("n_chars", [None if t is None else len(t) for t in texts])):
        field = b.schema.field(name)
        b = b.set_column(b.schema.get_field_index(name), field, pa.array(values, field.type))
    return b


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
#: A random 64-bit number for each byte, and the step from one place in a word to the next with its inverse.
_BYTE = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(2**20, _STEP, np.uint64)])
_BACK = np.cumprod(np.r_[np.uint64(1), np.full(2**20, pow(_STEP, -1, 2**64), np.uint64)])


def hashed_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash for each word (see WORD) of some texts in order, and the number of words of each text.

    With `fold_case`, A-Z count as a-z. A word's hash is a sum over its bytes, taken from running sums over
    the whole column, so no word becomes a Python object.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~_SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    first = np.flatnonzero(inside & np.r_[True, ~inside[:-1] | border[1:-1]])
    end = np.flatnonzero(inside & np.r_[~inside[1:] | border[1:-1], True]) + 1
    values = _BYTE[_FOLDED] if fold_case else _BYTE
    out, i = np.zeros(len(first), np.uint64), 0
    while i < len(first):
        a = first[i]
        j = max(i + 1, int(np.searchsorted(end, a + 2**20, side="right")))
        if end[i] - a > 2**20:
            # A single huge word, in pieces.
            for k in range(a, end[i], 2**20):
                piece = values[data[k : min(k + 2**20, end[i])]]
                out[i : i + 1] = mix64(out[i : i + 1]) + (piece * _POWERS[: len(piece)]).sum()
        else:
            sums = np.r_[np.uint64(0), np.cumsum(values[data[a : end[j - 1]]] * _POWERS[: end[j - 1] - a])]
            out[i:j] = (sums[end[i:j] - a] - sums[first[i:j] - a]) * _BACK[first[i:j] - a]
        i = j
    return mix64(out), np.diff(np.searchsorted(first, offsets))


def unused(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of df has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one-to-one)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train, rows: int) -> DataFrame:
    """Texts, labels and weights of at most `rows` labelled documents for which `train` holds.

    The sample is chosen by a hash of the id, half from each class where both have enough,
    so it does not depend on file order. A document with several labels takes the largest. The weight
    is the number of labelled documents of its class that a row stands for.
    """
    known = labels.where(F.col(label).isNotNull() & train).groupBy("doc_id").agg(F.max(label).alias("y"))
    shuffled = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for y in (0, 1)]
    weights = known.groupBy("y").agg(F.greatest(F.count(F.lit(1)) / (rows // 2), F.lit(1.0)).alias("weight"))
    chosen = shuffled[0].unionByName(shuffled[1]).join(F.broadcast(weights), "y")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y", "weight")
