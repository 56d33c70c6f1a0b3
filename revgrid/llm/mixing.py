"""Mix sources to target weights by drawing fixed-length blocks of words.

Every source's words are packed into blocks. Each output shard draws how many slots it gives each
source; a slot's number goes through the source's own pseudorandom permutation to a block number,
and blocks join the slots by that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgrid.llm.common import WORD, few_texts, mix64, stored, table, unused, with_texts

BLOCK = 64
CELL_ROWS = 2000
SHARD_SLOTS = 8192
#: Shards that one task draws.
TASK_SHARDS = 32
WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2


def source_targets(sizes: list[int], weights=WEIGHTS, share: float = SHARE, repeats: float = REPEATS) -> list[float]:
    """Target words of each source: shares by cycling weights, none above `repeats` times its size."""
    cap = np.array(sizes, float) * repeats
    weight = np.array([weights[i % len(weights)] for i in range(len(sizes))], float)
    target, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), share * float(sum(sizes))
    while free.any():
        offer = np.where(free, left * weight / weight[free].sum(), 0.0)
        full = free & (offer >= cap)
        if not full.any():
            target[free] = offer[free]
            break
        target[full] = cap[full]
        left -= cap[full].sum()
        free &= ~full
    return target.tolist()


def permuted(slot: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..n-1: a four-round Feistel network, walked until it lands below n."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def once(x):
        left, right = x >> shift, x & mask
        for r in range(4):
            left, right = right, left ^ (mix64(right + np.uint64((key * 4 + r + 1) % 2**63)) & mask)
        return (left << shift) | right

    x = once(slot.astype(np.uint64))
    while (out := x >= np.uint64(n)).any():
        x[out] = once(x[out])
    return x.astype(np.int64)


def _draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Block numbers drawn by each shard's slots of one source."""
    for b in batches:
        for r in b.itertuples(index=False):
            slot = np.arange(r.first_slot, r.end_slot)
            lap, at = slot // r.blocks, slot % r.blocks
            block = permuted(at, int(r.blocks), int(r.source_no))
            yield pd.DataFrame({"source_no": r.source_no, "block": block, "lap": lap, "shard": r.shard})


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in few_texts(batches):
        sizes = pa.array([len(WORD.findall(t or "")) for t in b["text"].to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([b["doc_id"], b["source"], sizes], ["doc_id", "source", "size"])


def _shard_counts(total: int, source_no: int, shards: int) -> np.ndarray:
    """Multinomial counts of one source's slots over the shards, the same in every run."""
    return np.random.default_rng(source_no).multinomial(total, np.full(shards, 1 / shards))


def _deal(shards: int):
    """Each shard's range of slots of every source."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                counts = _shard_counts(r.wanted, r.source_no, shards)
                end = np.cumsum(counts)
                dealt = pd.DataFrame({"shard": np.arange(shards), "first_slot": end - counts, "end_slot": end})
                yield dealt[counts > 0].assign(source_no=r.source_no, blocks=r.blocks)

    return run


def draw_blocks(docs: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Per-document sizes and targets, and the pieces of documents in blocks with their draws.

    First: doc_id, size, source_size, target, one row per row of docs. Second: doc_id, from_word,
    n_words, times (how often the mix takes that piece). Null texts have size 0; a null source is
    a source of its own, ordered last. The driver holds one small row per source, never a document.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text")
                   .mapInArrow(_sizes, "doc_id long, source string, size long"))
    per_source = sorted(sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect(),
                        key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r.n for r in per_source])
    rows = []
    shards = max(1, int(sum(targets) / block / SHARD_SLOTS))
    for i, (r, t) in enumerate(zip(per_source, targets)):
        blocks = -(-r.n // block)
        wanted = min(REPEATS * blocks, round(t * blocks / r.n)) if blocks else 0
        rows.append((i, r.source, r.n, float(t), max(1, r.rows // CELL_ROWS), blocks, wanted))
    schema = "source_no int, source string, source_size long, target double, cells long, blocks long, wanted long"
    plan = docs.sparkSession.createDataFrame(rows, schema)
    sources = plan.drop("blocks", "wanted")
    joined = sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.source)).drop("source")
    placed = joined.withColumn("cell", F.pmod(F.xxhash64("doc_id", "size"), F.col("cells")))
    cells = placed.groupBy("source_no", "cell").agg(F.sum("size").alias("cell_size"))
    before = F.sum("cell_size").over(Window.partitionBy("source_no").orderBy("cell")) - F.col("cell_size")
    offsets = cells.select("source_no", "cell", before.alias("cell_start"))
    inside = F.sum("size").over(Window.partitionBy("source_no", "cell").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("cell_start") + F.col("inside") - F.col("size")
    starts = placed.withColumn("inside", inside).join(offsets, ["source_no", "cell"]).withColumn("start", start)
    first, last = F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}")
    lo, hi = F.greatest(F.col("start"), F.col("block") * block), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)
    pieces = (
        starts.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
        .select("source_no", "block", "doc_id", "size", (lo - F.col("start")).alias("from_word"), (hi - lo).alias("n_words"))
    )
    dealt = plan.select("source_no", "blocks", "wanted").mapInPandas(
        _deal(shards), "source_no int, blocks long, shard long, first_slot long, end_slot long")
    # A set number of partitions, as Spark would merge these few rows into one task, which then drew every block.
    dealt = dealt.repartition(shards // TASK_SHARDS + 1, "source_no", "shard")
    drawn = dealt.mapInPandas(_draw, "source_no int, block long, lap long, shard long")
    # A row of dealt slots becomes thousands of blocks. Spark judges by the former and would broadcast the latter.
    times = drawn.groupBy("source_no", "block").agg(F.count("*").alias("times")).hint("merge")
    taken = pieces.join(times, ["source_no", "block"]).select("doc_id", "size", "from_word", "n_words", "times")
    return joined.select("doc_id", "size", "source_size", "target"), taken


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, size, source_size, target, taken (words, repeats counted)."""
    sized, pieces = draw_blocks(docs)
    rows = Window.partitionBy("doc_id", "size")
    per_doc = pieces.groupBy("doc_id", "size").agg(F.sum(F.col("n_words") * F.col("times")).alias("all_taken"))
    nth = F.row_number().over(rows.orderBy("source_size", "target"))
    share = F.expr("all_taken div copies") + (F.col("nth") <= F.col("all_taken") % F.col("copies")).cast("long")
    return (
        sized.withColumn("copies", F.count("*").over(rows)).withColumn("nth", nth)
        .join(per_doc, ["doc_id", "size"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce(share, F.lit(0)).cast("long").alias("taken"))
    )


def _rebuild(size: str, held: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_texts(batches):
            texts = []
            for text, n, pieces in zip(*(b[c].to_pylist() for c in ("text", size, held))):
                words = WORD.findall(text or "")
                spans = sorted((p["from_word"], p["n_words"], p["times"]) for p in pieces)
                if len(words) != n:
                    # The pieces are those of another row with this doc_id.
                    texts.append(None)
                elif sum(s[1] for s in spans) == n and all(s[2] == 1 for s in spans):
                    texts.append(text)
                else:
                    laps = range(max(s[2] for s in spans))
                    texts.append("\n".join(" ".join(w for f, k, t in spans if t > lap for w in words[f : f + k]) for lap in laps))
            kept = pa.array([t is not None for t in texts], pa.bool_())
            yield with_texts(b.drop_columns([size, held]).filter(kept), [t for t in texts if t is not None])

    return run


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with the columns of docs.

    A document keeps the words of its drawn blocks, once per draw; one taken whole and once keeps its
    text unchanged, and one with no drawn block goes. Rows that share a doc_id are told apart by their
    number of words; those without a doc_id go.
    """
    _, pieces = draw_blocks(docs)
    size, held = unused(docs, "size"), unused(docs, "pieces")
    per_doc = pieces.groupBy(F.col("doc_id").alias("of"), F.col("size").alias(size)).agg(
        F.collect_set(F.struct("from_word", "n_words", "times")).alias(held))
    joined = docs.join(per_doc, docs["doc_id"].cast("long") == per_doc["of"])
    return joined.select(*[docs[c] for c in docs.columns], per_doc[size], per_doc[held]).mapInArrow(_rebuild(size, held), docs.schema)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix at weights 3, 1, 2 and 150% of the words takes."""
    return mix_sources(table(spark, folder, "documents"))
