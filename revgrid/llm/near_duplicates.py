"""Near-duplicate documents by bottom-k sketches of word shingles.

Each document keeps the k smallest values of one hash function over its shingles. Inverted lists
of its rarest retained values bring similar documents together; the sketch of the union estimates
their similarity, and full shingle sets confirm it. Sketches that overlap as much as the threshold
less ESTIMATE_SLACK asks always share one of those rare values, so passages that many documents
quote pair nobody unless they make up most of both texts. Sets at the threshold whose union has at
most k shingles always overlap that much; larger ones fail to with a chance of about one in 100,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgrid.llm.common import few_texts, hashed_words, mix64, stored, table

SKETCH = 64
#: Five standard errors of a 64-value sketch.
ESTIMATE_SLACK = 0.25
#: Ratio between the sizes of neighbouring groups of sets.
SIZE_STEP = 1.03
#: Entries of the table that tells how widely shingles are spread (a power of two).
SPREAD_SLOTS = 2**20


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a shorter text is one shingle, an empty one none."""
    hashes, counts = hashed_words(texts, fold_case=True)
    return [_shingles(h, width) for h in np.split(hashes, np.cumsum(counts)[:-1])]


def _arrays(sets: list[np.ndarray]) -> pa.Array:
    """A column of arrays of longs."""
    ends = np.cumsum([0, *map(len, sets)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))


def _shingles(h: np.ndarray, width: int) -> np.ndarray:
    if not len(h):
        return h
    width = min(width, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - width + 1 + i])
    return np.unique(out)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_texts(batches):
            sets = shingle_sets(b["text"], width)
            yield pa.RecordBatch.from_pydict({
                "doc_id": b["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array([int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                "set_b": pa.array([int(mix64(s + np.uint64(1)).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                "sketch": _arrays([s[:SKETCH] for s in sets]),
            })

    return run


def _full_sets(width: int):
    """Replace the text of each row, its last column, by its full shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_texts(batches):
            full = _arrays(shingle_sets(b["text"], width))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], full], [*b.schema.names[:-1], "full"])

    return run


def _first_shingles(spread: np.ndarray, percent: int):
    """Order each set from little to widely spread shingles, and keep those that can be the first two sets share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in few_texts(batches):
            sizes = b["full"].value_lengths().to_numpy()
            first = []
            for s in np.split(b["full"].flatten().to_numpy(), np.cumsum(sizes)[:-1]):
                order = np.lexsort((s, spread[s & (SPREAD_SLOTS - 1)]))
                first.append(s[order[: len(s) * (100 - percent) // 100 + 1]])
            n = pa.array(sizes, pa.int64())
            yield pa.RecordBatch.from_pydict({"node": b["node"], "component": b["component"], "n": n, "first": _arrays(first)})

    return run


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): one row per node with its smallest reachable node.

    Alternates two rounds that hang every node's neighbours on its smallest neighbour, until
    nothing changes. Neighbours are never gathered: each round is an aggregate and a join.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large)
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
        )).alias("e")).select("e.a", "e.b").where("a <> b").distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the threshold."""
    side = lambda n: nodes.select(F.col("node").alias(n), F.col("n_shingles").alias("n" + n), F.col("sketch").alias("s" + n))
    union = F.slice(F.array_sort(F.transform(F.array_union("sa", "sb"), _unsigned)), 1, SKETCH)
    shared = F.transform(F.array_intersect("sa", "sb"), _unsigned)
    likely = stored(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)
        .where(F.size(F.array_intersect(union, shared)) >= F.size(union) * (percent / 100 - ESTIMATE_SLACK))
        .select("a", "b").distinct()
    )
    # Once stored, Spark knows how few these are, and need not shuffle all texts to find theirs.
    wanted = stored(likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct())
    keyed = docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node").select("node", "text")
    full = stored(keyed.mapInArrow(_full_sets(width), "node long, full array<long>"))
    fa, fb = (full.select(F.col("node").alias(n), F.col("full").alias("f" + n)) for n in "ab")
    common = F.size(F.array_intersect("fa", "fb"))
    return (
        likely.join(fa, "a").join(fb, "b").withColumn("common", common)
        .where(F.col("common") * 100 >= (F.size("fa") + F.size("fb") - F.col("common")) * percent)
        .select("a", "b").distinct()
    )


def _unsigned(x):
    """Order signed longs as the unsigned hashes they hold."""
    return x.bitwiseXOR(F.lit(-(2**63)))


def _rare_values(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, key) for the rarest retained values of each node, without those that no other node has."""
    values = nodes.select("node", F.size("sketch").alias("size"), F.explode("sketch").alias("key"))
    shared = values.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1")
    held = values.join(shared, "key").groupBy("node", "size").agg(F.array_sort(F.collect_list(F.struct("nodes", "key"))).alias("held"))
    posted = F.ceil(F.col("size") * (1 - percent / 100 + ESTIMATE_SLACK)) + 1
    left = F.greatest(posted - (F.col("size") - F.size("held")), F.lit(0)).cast("int")
    return held.select("node", F.explode(F.slice("held", F.lit(1), left)).alias("v")).select("node", "v.key")


def _possible_pairs(nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can reach the threshold, from nodes (node, component).

    All sets are ordered alike, from shingles of few components to widespread ones. The first shingle that
    two sets share bounds their overlap by what follows it, so only a set's first shingles are posted, by the
    size of the smaller set: far fewer than all pairs of a large group meet. Any common order finds every
    pair. This one rests on a table of SPREAD_SLOTS sums, whatever the size of the corpus.
    """
    t = percent / 100
    bucket = lambda n: F.floor(F.log(n) / math.log(SIZE_STEP) + 1e-9)
    # All members of a component count as one holder of the shingles that they share.
    weights = nodes.join(nodes.groupBy("component").agg((1 / F.count("*")).alias("weight")), "component")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(weights, "node").select("node", "component", "weight", "text")
    sets = stored(texts.mapInArrow(_full_sets(width), "node long, component long, weight double, full array<long>"))
    slots = (
        sets.select("weight", F.explode("full").alias("value"))
        .groupBy(F.pmod("value", F.lit(SPREAD_SLOTS)).alias("slot")).agg(F.sum("weight").alias("holders")).toArrow()
    )
    spread = np.zeros(SPREAD_SLOTS, np.uint8)
    spread[slots["slot"].to_numpy()] = np.rint(4 * np.log2(1 + slots["holders"].to_numpy()))
    posted = stored(sets.mapInArrow(_first_shingles(spread, percent), "node long, component long, n long, first array<long>"))
    placed = posted.select("node", "component", "n", F.posexplode("first").alias("i", "value"))
    placed = placed.select("node", "component", "n", "value", (F.col("n") - F.col("i")).alias("after"))
    met = placed.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = stored(placed.join(met.select("value"), "value"))
    small = placed.where(F.col("after") * (1 + t) >= F.col("n") * 2 * t - 1e-6).select(
        "value", bucket(F.col("n")).alias("bucket"), *(F.col(c).alias(c + "_s") for c in ("node", "component", "n", "after")))
    large = placed.withColumn("bucket", F.explode(F.sequence(bucket(F.greatest(F.col("n") * t, F.lit(1.0))), bucket(F.col("n")))))
    large = large.where(F.col("after") * (1 + t) >= (F.col("n") + F.pow(F.lit(SIZE_STEP), F.col("bucket"))) * t - 1e-3)
    enough = F.least("after", "after_s") * (1 + t) >= (F.col("n") + F.col("n_s")) * t - 1e-6
    met = large.join(small, ["value", "bucket"]).where((F.col("component") != F.col("component_s")) & (F.col("n_s") <= F.col("n")) & enough)
    return met.select(F.least("node", "node_s").alias("a"), F.greatest("node", "node_s").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of `width`-word shingles have a Jaccard similarity of at
    least `percent` / 100. Equal sets form one class first. Each class is then compared with the
    smallest and largest class of every inverted list it is in; classes of longer lists that still hold
    several components are then paired by their full sets. Null and empty texts are linked with nothing.
    Rows that share a doc_id count as one document, linked if any of its texts is.
    """
    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(docs.mapInArrow(_sketches(width), schema))
    nodes = stored(
        rows.where("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    keys = _rare_values(nodes, percent)
    hubs = keys.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi"), F.count("*").alias("nodes")).where("lo < hi")
    lists = stored(keys.join(hubs, "key"))
    stars = lists.select(F.explode(F.array("lo", "hi")).alias("a"), F.col("node").alias("b")).where("a <> b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(_confirmed(stars, nodes, docs, width, percent))
    found = components(links)
    open_lists = (
        # With up to three nodes, every pair of the list has met already.
        lists.where("nodes > 3").select("key", "node").join(found, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    split = open_lists.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
    rest = open_lists.join(split, "key").select("node", "component").distinct()
    pairs = _possible_pairs(stored(rest), docs, width, percent)
    links = links.union(_confirmed(pairs, nodes, docs, width, percent))
    final = components(links)
    classes = nodes.join(final, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return (
        rows.drop("sketch").join(classes, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(table(spark, folder, "documents"), width=3, percent=85)
