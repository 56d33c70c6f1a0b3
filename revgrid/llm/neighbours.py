"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order, and posted in the inverted file of each. A query reads the
files of its own pivots, ranks what it meets by footrule distance between the two orders, and measures the best
candidates exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgrid.llm.common import stored, table

PIVOTS = 128
ORDERED = 24
#: Rows measured at first for each query in a batch.
CANDIDATES = 600
QUERY_BLOCK = 8192


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of rows without null or non-finite components that are not zero throughout."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector"))
    return rows.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def pivot_order(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each row, nearest first."""
    d = (pivots**2).sum(1) - 2 * x @ pivots.T
    return np.argsort(d, axis=1, kind="stable")[:, : min(ORDERED, len(pivots))]


def _measured(ranked: np.ndarray, rows: np.ndarray, x: np.ndarray, own: int, query: np.ndarray, k: int):
    """The k nearest of the ranked rows and their distances.

    Reads on, twice as far each time, until a further stretch holds none of the k nearest: where the ranking tells
    little, that may be all rows.
    """
    top, score = np.zeros(0, np.int64), np.zeros(0)
    start, end = 0, CANDIDATES
    while start < len(ranked):
        more = ranked[start:end]
        more = more[rows[more] != own]
        met = np.r_[top, more]
        distance = np.r_[score, np.sqrt(((x[more] - query) ** 2).sum(1))]
        if len(met) > k:
            # Ties at the edge stay, for the smaller id to win.
            near = distance <= np.partition(distance, k - 1)[k - 1]
            met, distance = met[near], distance[near]
        best = np.lexsort((rows[met], distance))[:k]
        settled = start and np.array_equal(met[best], top)
        top, score = met[best], distance[best]
        if settled:
            break
        start, end = end, 2 * end
    return top, score


def _search(pivots: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = pivot_order(queries, pivots)
        depth = asked.shape[1]
        for b in batches:
            b = b[b["vector"].map(len) == queries.shape[1]].sort_values("vec_id")
            if not len(b):
                continue
            rows, x = b["vec_id"].to_numpy(), np.stack(b["vector"].to_numpy())
            order = pivot_order(x, pivots)
            by_pivot = np.argsort(order, axis=None, kind="stable")
            ends = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
            post_row, post_rank = by_pivot // depth, by_pivot % depth
            out = []
            for q, wanted in enumerate(asked):
                gain = np.zeros(len(rows), np.int64)
                for rank, p in enumerate(wanted):
                    files = slice(ends[p], ends[p + 1])
                    # A pivot missing from an order counts as standing just after its end.
                    gain[post_row[files]] += (depth - rank) + (depth - post_rank[files]) - np.abs(rank - post_rank[files])
                top, score = _measured(np.argsort(-gain, kind="stable"), rows, x, ids[q], queries[q], k)
                out.append(pd.DataFrame({"query_id": ids[q], "vec_id": rows[top], "score": score}))
            yield pd.concat(out)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest rows of vectors found for each row of queries.

    Every vector is indexed. Queries go out in blocks of QUERY_BLOCK, so what a task is sent is bounded. Nearness is Euclidean, ties go
    to the smaller vec_id, and a query never finds its own id. Vectors of another length than the query's take no part.
    """
    rows = usable(vectors)
    pivots = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS)
    pivots = [r.vector for r in pivots.collect()]
    schema = "query_id long, vec_id long, score double"
    found = vectors.sparkSession.createDataFrame([], schema)
    asked = usable(queries).toLocalIterator()
    while block := list(islice(asked, QUERY_BLOCK)):
        for width in {len(r.vector) for r in block}:
            alike = [r for r in block if len(r.vector) == width]
            ids, at = np.array([r.vec_id for r in alike]), np.array([r.vector for r in alike])
            own = np.array([p for p in pivots if len(p) == width] or at[:1])
            found = found.union(stored(rows.mapInPandas(_search(own, ids, at, k), schema)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every embedding whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
