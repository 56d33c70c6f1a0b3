"""Audit how far the word use of each source lies from the other sources of its language.

Terms are counted in numpy, packed by length: up to 8 bytes make one 64-bit word and up to 16 make two,
which are radix-sorted and counted in runs; longer terms are sorted as bytes, in buckets of similar
length. Spark then brings the counts of a term together. Shares are whole numbers (parts of SCALE, with
two added to each count), so all sums are exact and do not depend on the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgrid.llm.common import stored, table

MIN_DOCUMENTS = 10
SCALE = 1_000_000_000
TOP_TERMS = 10
#: Text bytes counted in one go; a longer text is still taken whole.
BYTES_AT_ONCE = 8_000_000
#: Counts a task holds before it passes them on.
RUNS_AT_ONCE = 2_000_000

# Bytes of terms: ASCII letters and everything beyond ASCII.
_TERM = np.zeros(256, bool)
_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Runs:
    """Occurrences and documents of terms (`keys`, equally long columns) per source, sorted by term and source."""

    keys: list[np.ndarray]
    group: np.ndarray
    count: np.ndarray
    docs: np.ndarray

    def merged(self, order: np.ndarray, new_doc: np.ndarray | None = None) -> "Runs":
        """Neighbours of equal term and source in `order` added up; `new_doc` marks where a document starts."""
        keys, group = [k[order] for k in self.keys], self.group[order]
        opens = np.r_[True, _changes(keys) | (group[1:] != group[:-1])]
        docs = self.docs[order] if new_doc is None else (opens | new_doc).astype(np.int64)
        at = np.flatnonzero(opens)
        return Runs([k[at] for k in keys], group[at], np.add.reduceat(self.count[order], at), np.add.reduceat(docs, at))


def _changes(keys: list[np.ndarray]) -> np.ndarray:
    return np.logical_or.reduce([k[1:] != k[:-1] for k in keys])


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order of unsigned columns, most significant first, by 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, key.dtype.itemsize * 8, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _order(keys: list[np.ndarray]) -> np.ndarray:
    return np.argsort(keys[0], kind="stable") if keys[0].dtype.kind == "S" else radix_order(keys)


def _word(at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The first `length` bytes (at most 8) of big-endian words, the rest zero."""
    cut = (8 * (8 - np.clip(length, 1, 8))).astype(np.uint64)
    return at >> cut << cut


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> dict[int, Runs]:
    """Runs by bucket (bytes a term may have) of UTF-8 texts data[offsets[i]:offsets[i + 1]], sorted by group."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _TERM[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    first = np.flatnonzero(inside & np.r_[True, ~inside[:-1] | border[1:-1]]) if len(data) else np.zeros(0, int)
    last = np.flatnonzero(inside & np.r_[~inside[1:] | border[1:-1], True]) if len(data) else first
    length = last - first + 1
    doc = np.searchsorted(offsets, first, side="right") - 1
    text = np.r_[_LOWER[data], np.zeros(16, np.uint8)]
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    width = np.where(length <= 8, 8, np.where(length <= 16, 16, 1 << np.ceil(np.log2(length)).astype(int)))
    out = {}
    for w in np.unique(width):
        of = np.flatnonzero(width == w)
        at, n = first[of], length[of]
        if w <= 16:
            keys = [_word(words[at + i].astype(np.uint64), n - i) for i in range(0, w, 8)]
        else:
            keys = [np.array([text[a : a + k].tobytes() for a, k in zip(at, n)], dtype=f"S{w}")]
        order = _order(keys)
        docs = doc[of][order]
        once = Runs(keys, groups[doc[of]], np.ones(len(of), np.int64), np.ones(len(of), np.int64))
        out[int(w)] = once.merged(order, np.r_[True, docs[1:] != docs[:-1]])
    return out


def _together(parts: list[Runs]) -> Runs:
    if len(parts) == 1:
        return parts[0]
    all_ = Runs([np.concatenate(k) for k in zip(*(p.keys for p in parts))], *(np.concatenate([getattr(p, f) for p in parts]) for f in ("group", "count", "docs")))
    by_group = np.argsort(all_.group, kind="stable")
    return all_.merged(by_group[_order([k[by_group] for k in all_.keys])])


def _rows(runs: Runs, langs: np.ndarray) -> pa.RecordBatch:
    """One row per language and term, with what each source holds of it."""
    lang = langs[runs.group]
    at = np.flatnonzero(np.r_[True, _changes(runs.keys) | (lang[1:] != lang[:-1])])
    held = pa.StructArray.from_arrays([pa.array(runs.group), pa.array(runs.count), pa.array(runs.docs)], ["id", "count", "docs"])
    held = pa.ListArray.from_arrays(pa.array(np.r_[at, len(lang)].astype(np.int32)), held)
    none = np.zeros(len(at), np.int64)
    if runs.keys[0].dtype.kind == "S":
        words, tail = [none, none], pa.array(runs.keys[0][at].tolist(), pa.binary())
    else:
        words, tail = ([k[at].view(np.int64) for k in runs.keys] + [none])[:2], pa.nulls(len(at), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(lang[at]), *map(pa.array, words), tail, held], ["lang", "first", "second", "tail", "held"])


def _counted(ids: dict[tuple[str, str], int], langs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Runs]] = {}
        for b in batches:
            group = np.array([ids[k] for k in zip(b["lang"].to_pylist(), b["source"].to_pylist())], np.int32)
            order = np.argsort(group, kind="stable")
            text, group = b["text"].cast(pa.large_binary()).take(pa.array(order)), group[order]
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
            cuts = np.unique(np.searchsorted(offsets, np.arange(offsets[0], offsets[-1], BYTES_AT_ONCE)))
            for i, j in zip(cuts, [*cuts[1:], len(group)]):
                for w, runs in count_terms(data, offsets[i : j + 1], group[i:j]).items():
                    held.setdefault(w, []).append(runs)
            held = {w: [_together(parts)] for w, parts in held.items()}
            if sum(len(r.group) for parts in held.values() for r in parts) > RUNS_AT_ONCE:
                yield from (_rows(parts[0], langs) for parts in held.values())
                held = {}
        yield from (_rows(parts[0], langs) for parts in held.values())

    return run


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * count / total) for 0 < count <= total, by long division, so that no product overflows."""
    rest, out = np.asarray(count, np.int64), np.int64(0)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _items(b: pd.DataFrame) -> np.ndarray:
    """The terms' bytes."""
    words = np.stack([b["first"].to_numpy(), b["second"].to_numpy()], axis=1).astype(">i8")
    short = np.frombuffer(words.tobytes(), "S16")
    return np.array([s if t is None else bytes(t) for s, t in zip(short.tolist(), b["tail"])], dtype=object)


def _compared(groups: dict[int, np.ndarray], totals: np.ndarray, kept: dict[int, int], top: int):
    """Pair sums, and each source's best terms, over the terms of each batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {lang: np.zeros((len(ids), len(ids)), np.int64) for lang, ids in groups.items()}
        for b in batches:
            items = _items(b)
            for lang, rows in b.groupby("lang").indices.items():
                ids = groups[lang]
                rows = rows[np.argsort(items[rows])]
                counts = np.zeros((len(ids), len(rows)), np.int64)
                n = [len(x) for x in b["ids"].iloc[rows]]
                counts[np.searchsorted(ids, np.concatenate(b["ids"].iloc[rows].to_list())), np.repeat(np.arange(len(rows)), n)] = np.concatenate(
                    b["counts"].iloc[rows].to_list())
                total = totals[ids] + 2 * kept[lang]
                p = shares(counts + 2, total[:, None])
                for i in range(len(ids)):
                    sums[lang][i] += difference(p[i], p).sum(axis=1)
                q = shares(counts.sum(axis=0) + 2, int(totals[ids].sum()) + 2 * kept[lang])
                f = np.where((counts > 0) & (p > q), difference(p, q), -1)
                for i, values in enumerate(f):
                    # Terms are in byte order, so a stable sort settles ties.
                    best = [j for j in np.argsort(-values, kind="stable")[:top] if values[j] >= 0]
                    if not best:
                        continue
                    yield pd.DataFrame({"id": ids[i], "other": -1, "item": [items[rows[j]].decode() for j in best], "value": values[best]})
        for lang, s in sums.items():
            a, b_ = np.indices(s.shape).reshape(2, -1)
            yield pd.DataFrame({"id": groups[lang][a], "other": groups[lang][b_], "item": None, "value": s.ravel()})

    return run


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ: lang, source, part, item, value, rank.

    A language's terms are runs of letters and non-ASCII characters, A-Z in lower case, found in at least
    `min_documents` of its documents. Part `pair` ranks all other sources of the language by the summed
    difference of term shares, part `term` the `top` terms that the source uses more than its language.
    Null texts, languages and sources read as empty ones; a source without terms still has its pairs, and
    an empty table gives no rows. Rows count as documents, repeated ones too; further columns are ignored.
    Spark's driver holds one entry per source, of which the result has every pair.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    lang_names = sorted({lang for lang, _ in names})
    langs = np.array([lang_names.index(lang) for lang, _ in names], np.int32)
    counted = docs.mapInArrow(
        _counted({k: i for i, k in enumerate(names)}, langs),
        "lang int, first long, second long, tail binary, held array<struct<id:int,count:long,docs:long>>")
    term = ["lang", "first", "second", "tail"]
    per_source = (
        counted.repartition(*term).select(*term, F.explode("held").alias("h")).select(*term, "h.*")
        .groupBy(*term, "id").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    )
    kept = stored(
        per_source.groupBy(*term).agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("id", "count")).alias("held"))
        .where(F.col("docs") >= min_documents).select(*term, F.col("held.id").alias("ids"), F.col("held.count").alias("counts"))
    )
    terms = {r["lang"]: r["n"] for r in kept.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    totals = np.zeros(len(names), np.int64)
    for r in kept.select(F.explode(F.arrays_zip("ids", "counts")).alias("h")).groupBy("h.ids").agg(F.sum("h.counts").alias("n")).collect():
        totals[r["ids"]] = r["n"]
    groups = {lang: np.flatnonzero(langs == lang) for lang in terms}
    compared = kept.mapInPandas(_compared(groups, totals, terms, top), "id int, other int, item string, value long")
    compared = stored(compared.groupBy("id", "other", "item").agg(F.sum("value").alias("value")))
    named = spark.createDataFrame([(i, *k) for i, k in enumerate(names)], "id int, lang string, source string")
    other = named.select(F.col("id").alias("other"), "lang", F.col("source").alias("item"))
    pairs = (
        named.join(other, "lang").where("id <> other")
        .join(compared.where("item IS NULL").drop("item"), ["id", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    )
    best = compared.where("item IS NOT NULL").join(F.broadcast(named), "id").select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = pairs.unionByName(best).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of the documents table."""
    return source_divergence(table(spark, folder, "documents"))
