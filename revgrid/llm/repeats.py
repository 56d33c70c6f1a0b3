"""Remove passages that already occurred, with truncated suffix trees split by prefixes.

A repeat is a node at depth `window` of the suffix tree over all words that has several leaves. The tree
is never built whole. Every window belongs to the subtree of one prefix: of its inner runs of PREFIX
words, the one with the smallest hash. Equal windows choose the same prefix, and neighbouring windows
mostly share one, so a prefix is sent to its subtree once, with the paths of all its windows. In a
subtree, the first leaf of each node stays and all later ones are removed.

Very frequent prefixes are lengthened to the whole window, so their subtrees become small. Windows that are
very frequent themselves need no subtree: their first places are looked up once and handed to all tasks.
Which prefixes and windows those are is estimated from a sample of documents; the result does not depend on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import WORD, few_texts, hashed_words, mix64, table, unused, with_texts

PREFIX = 8
WINDOW = 20
#: Text bytes taken in one go, for which a task needs some 30 times as much memory; a longer text is still taken whole.
BYTES_AT_ONCE = 1_000_000
#: One document in SAMPLE shows which prefixes and windows are frequent: those it has at least FREQUENT
#: times, and in at least one of SHARE documents of the sample. That bounds how many there can be.
SAMPLE, FREQUENT, SHARE = 64, 16, 10_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POSTED = "prefix long, doc_id long, start int, paths binary"
#: Bytes of each posted path. Paths are compared under one prefix only, so with it they have 14 bytes.
_PATH = 6


def path_hashes(h: np.ndarray, depth: int) -> np.ndarray:
    """Hash of the `depth` words from each position that has as many."""
    return mix64(_joined(h, depth)) if len(h) >= depth else np.zeros(0, np.uint64)


def _joined(h: np.ndarray, depth: int) -> np.ndarray:
    """Polynomial of `depth` neighbouring values, put together from two halves."""
    if depth == 1:
        return h
    half = depth // 2
    part, power = _joined(h, half), np.uint64(pow(int(_STEP), half, 2**64))
    out = part[:-half] * power + part[half:]
    return out[:-1] * _STEP + h[depth - 1 :] if depth % 2 else out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the `width` values from each position that has as many."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Prefix, path, document and start of every window, for some documents at a time."""
    inner = min(PREFIX, window)
    size = np.cumsum(pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.unique(np.searchsorted(size, np.arange(0, size[-1] if len(size) else 0, BYTES_AT_ONCE), side="right"))
    for i, j in zip(cuts, [*cuts[1:], batch.num_rows]):
        h, n = hashed_words(batch["text"][i:j])
        if len(h) < window:
            continue
        start = np.arange(len(h)) - np.repeat(np.cumsum(n) - n, n)
        path = path_hashes(h, window)
        prefix = _smallest(path_hashes(h, inner), window - inner + 1)
        inside = (start + window <= np.repeat(n, n))[: len(path)]
        doc = np.repeat(batch["doc_id"][i:j].to_numpy(zero_copy_only=False), n)[: len(path)]
        yield tuple(x[inside] for x in (prefix.view(np.int64), path.view(np.int64), doc.astype(np.int64), start[: len(path)].astype(np.int32)))


def _in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Place of each value in an ordered array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def _posted(window: int, prefixes: np.ndarray, paths: np.ndarray, docs: np.ndarray, starts: np.ndarray):
    """Post each run of windows with one prefix; windows of `paths` count as later unless at their first place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for prefix, path, doc, start in _windows(b, window):
                known = _in(path, paths)
                later = (known >= 0) & ((doc != docs[known]) | (start != starts[known])) if len(paths) else known >= 0
                # Decided windows travel with their document, without paths.
                prefix = np.where(known >= 0, doc, np.where(_in(prefix, prefixes) >= 0, path, prefix))
                wanted = (known < 0) | later
                prefix, path, doc, start, known = (x[wanted] for x in (prefix, path, doc, start, known))
                if not len(path):
                    continue
                opens = np.r_[True, (prefix[1:] != prefix[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | ((known[1:] < 0) != (known[:-1] < 0))]
                at = np.flatnonzero(opens)
                # A decided run is marked by a start below zero and holds its length instead of paths.
                decided = known[at] >= 0
                length = np.diff(np.r_[at, len(path)])
                values = np.where(known >= 0, np.repeat(length, length), path)
                keep = (known < 0) | opens
                offsets = np.r_[0, np.cumsum(np.where(decided, 1, length))].astype(np.int32) * np.int32(_PATH)
                packed = np.ascontiguousarray(values[keep].astype("<i8").view(np.uint8).reshape(-1, 8)[:, :_PATH])
                lists = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
                first = np.where(decided, -1 - start[at], start[at]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(prefix[at]), pa.array(doc[at]), pa.array(first), lists], ["prefix", "doc_id", "start", "paths"])

    return run


def _repeated(prefixes: pa.Table) -> pa.RecordBatch:
    """doc_id, start, until (exclusive) of the runs of later leaves in whole subtrees."""
    posted = prefixes.combine_chunks()
    packed = posted["paths"].to_pylist()
    length = np.array([len(p) for p in packed]) // _PATH
    path = np.zeros((length.sum(), 8), np.uint8)
    path[:, :_PATH] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, _PATH)
    path = path.view("<i8")[:, 0]
    prefix = posted["prefix"].to_numpy()
    subtree = np.cumsum(np.r_[False, prefix[1:] != prefix[:-1]])
    doc, first = (posted[c].to_numpy() for c in ("doc_id", "start"))
    decided = first < 0
    run = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(path)) - np.repeat(np.cumsum(length) - length, length)
    docs, start = doc[run], first[run] + place
    tree = subtree[run]
    order = np.lexsort((start, docs, path, tree))
    order = order[~decided[run[order]]]
    later = np.zeros(len(path), bool)
    if len(order):
        opens = np.flatnonzero(np.r_[True, (np.diff(path[order]) != 0) | (np.diff(tree[order]) != 0)])
        head = np.repeat(order[opens], np.diff(np.r_[opens, len(order)]))
        later[order] = (docs[order] != docs[head]) | (start[order] != start[head])
    at = np.flatnonzero(later & ~(np.r_[False, later[:-1]] & (place > 0)))
    end = np.flatnonzero(later & ~(np.r_[later[1:], False] & np.r_[place[1:] > 0, False]))
    known = np.flatnonzero(decided)
    begin = -1 - first[known]
    return pa.RecordBatch.from_arrays([
        pa.array(np.r_[docs[at], doc[known]]),
        pa.array(np.r_[start[at], begin].astype(np.int32)),
        pa.array(np.r_[start[end] + 1, begin + path[np.cumsum(length)[known] - 1]].astype(np.int32)),
    ], ["doc_id", "start", "until"])


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later leaves of the subtrees of a partition sorted by prefix. The last one may go on in the next batch."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        prefix = b["prefix"].to_numpy()
        cut = int(np.searchsorted(prefix, prefix[-1]))
        if cut or (held and held[-1]["prefix"][-1].as_py() != prefix[-1]):
            yield _repeated(pa.Table.from_batches([*held, b.slice(0, cut)], b.schema))
            held = []
        held.append(b.slice(cut))
    if held:
        yield _repeated(pa.Table.from_batches(held))


def _frequent(docs: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefixes and paths that are very frequent in a sample of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for prefix, path, _, start in _windows(b, window):
                opens = np.r_[True, (prefix[1:] != prefix[:-1]) | (start[1:] != start[:-1] + 1)]
                for values, whole in ((prefix[opens], False), (path, True)):
                    value, count = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(np.full(len(value), whole)), pa.array(count)], ["value", "whole", "n"])

    sample = docs.where(F.xxhash64("doc_id") % SAMPLE == 0)
    enough = F.greatest(F.lit(FREQUENT), F.lit(sample.select("doc_id").count() / SHARE))
    counts = sample.mapInArrow(run, "value long, whole boolean, n long").groupBy("value", "whole").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= enough).select("value", "whole").toPandas()
    return tuple(np.sort(rows["value"][rows["whole"] == w].to_numpy(np.int64)) for w in (False, True))


def _first_places(docs: DataFrame, window: int, paths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The given paths that occur, in order, with the document and start of their first windows."""
    if not len(paths):
        return paths, np.zeros(0, np.int64), np.zeros(0, np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, path, doc, start in _windows(b, window):
                at = np.flatnonzero(_in(path, paths) >= 0)
                at = at[np.lexsort((start[at], doc[at], path[at]))]
                at = at[np.r_[True, path[at][1:] != path[at][:-1]]] if len(at) else at
                yield pa.RecordBatch.from_arrays([pa.array(x[at]) for x in (path, doc, start)], ["path", "doc_id", "start"])

    places = docs.mapInArrow(run, "path long, doc_id long, start int")
    first = places.groupBy("path").agg(F.min(F.struct("doc_id", "start")).alias("p")).select("path", "p.doc_id", "p.start").toPandas().sort_values("path")
    return first["path"].to_numpy(np.int64), first["doc_id"].to_numpy(np.int64), first["start"].to_numpy(np.int32)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, start, until of all windows of words whose sequence also starts earlier, as runs of starts.

    Earlier means in a smaller doc_id, or before in the same document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    prefixes, paths = _frequent(texts, window)
    posted = texts.mapInArrow(_posted(window, prefixes, *_first_places(texts, window, paths)), _POSTED)
    subtrees = posted.repartition("prefix").sortWithinPartitions("prefix")
    return subtrees.mapInArrow(_subtrees, "doc_id long, start int, until int")


def _kept(n_words: int, runs, window: int) -> np.ndarray:
    """Which words no repeated window covers."""
    cover = np.zeros(n_words + 1, np.int64)
    np.add.at(cover, [r["start"] for r in runs], 1)
    np.subtract.at(cover, [r["until"] + window - 1 for r in runs], 1)
    return np.cumsum(cover)[:-1] == 0


def _cut(window: int, column: str, make):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_texts(batches):
            yield make(b.drop_columns([column]), b[column].to_pylist(), window)

    return run


def _with_runs(docs: DataFrame, window: int, make, schema) -> DataFrame:
    column = unused(docs, "runs")
    runs = repeated_windows(docs, window).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "until")).alias(column))
    joined = docs.join(runs, F.col("doc_id").cast("long") == runs["of"], "left").select(*[docs[c] for c in docs.columns], runs[column])
    return joined.mapInArrow(_cut(window, column, make), schema)


def _digest(b: pa.RecordBatch, runs: list, window: int) -> pa.RecordBatch:
    n_words, n_removed, digests = [], [], []
    for text, at in zip(b["text"].to_pylist(), runs):
        words = kept = WORD.findall(text or "")
        if at is not None:
            kept = [w for w, k in zip(words, _kept(len(words), at, window)) if k]
        n_words.append(len(words))
        n_removed.append(len(words) - len(kept))
        digests.append(hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return pa.RecordBatch.from_arrays(
        [b["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())],
        ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _shorten(b: pa.RecordBatch, runs: list, window: int) -> pa.RecordBatch:
    texts = []
    for text, at in zip(b["text"].to_pylist(), runs):
        if at is not None:
            begins = [w.start() for w in WORD.finditer(text)]
            keep = _kept(len(begins), at, window)
            text = "".join(text[i:j] for i, j, k in zip(begins, [*begins[1:], len(text)], keep) if k).rstrip()
        texts.append(text)
    return with_texts(b, texts)


def repeat_digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the SHA-256 of the kept words, one row per row of docs.

    Null texts, texts shorter than a window and rows without a doc_id lose nothing. Repeated rows count as
    one document.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_runs(rows, window, _digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs with every repeated passage cut from text, and n_chars to match; white space around kept words stays."""
    return _with_runs(docs, window, _shorten, docs.schema)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What 20-word repeat removal keeps of each document."""
    return repeat_digests(table(spark, folder, "documents"))
