"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are turned into integers, and the largest inner products are found exactly.  A
*posting* is one component of one vector, and its quantised *impact* is its magnitude's
number of binary digits.  Postings of equal impact form a segment.  Segments are
processed from the highest impact down, for a block of queries at once, and add their share
to the scores so far.

After each segment the Cauchy-Schwarz inequality bounds what a vector's remaining postings can
still add or take away: the length of that remainder times the query's length.  A
vector whose upper bound lies below the k-th best lower bound can't be a result.
Processing stops once this proves that few possible members are left (or no postings are),
and those are scored exactly.

Queries and vectors are dealt into blocks of bounded size by a hash of their ids, and every pair
of blocks is one task, which returns k results per query.  A task's memory doesn't
depend on the number of vectors.

**Odd rows.**  Vectors that are null or hold null or non-finite components take no part, nor do
rows with a null id.  An id that occurs more than once takes part once, with its smallest vector.
Vectors of another length than a query's aren't compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.staging import staged

#: Vectors and queries of one task.
VECTORS, QUERIES = 8192, 1024
#: Possible members per query that are few enough to be scored exactly.
FEW = 64


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) != float("inf"))), F.lit(False))


class ImpactIndex:
    """Integer vectors as posting segments by descending impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors = vectors.astype(np.float64)
        impact = np.frexp(np.abs(vectors))[1]  # a magnitude's binary digits; 0 for zero
        self.segments, remainder = [], vectors.copy()
        for level in np.unique(impact)[::-1]:
            own = impact == level
            remainder[own] = 0
            # Rounded up a little, so that the bound holds in floating point.
            rest = np.sqrt((remainder * remainder).sum(1)) * (1 + 1e-9)
            self.segments.append((np.where(own, vectors, 0.0), rest))

    def top(self, queries: np.ndarray, excluded: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """For each query, positions that surely include its k best vectors but ``excluded``.

        ``excluded`` is each query's own position, or -1.
        """
        queries = queries.astype(np.float64)
        length = np.sqrt((queries * queries).sum(1)) * (1 + 1e-9)
        scores = np.zeros((len(queries), len(self.vectors)))
        own = np.flatnonzero(excluded >= 0)
        scores[own, excluded[own]] = -np.inf
        k = min(k, len(self.vectors))
        possible = np.ones(scores.shape, bool)
        for segment, rest in self.segments:
            scores += queries @ segment.T
            slack = length[:, None] * rest
            least = np.partition(scores - slack, -k, axis=1)[:, -k]
            possible = scores + slack >= least[:, None]
            if possible.sum() <= FEW * len(queries):
                break
        possible[own, excluded[own]] = False
        for row in possible:
            yield np.flatnonzero(row)


def _best(index: ImpactIndex, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
          k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of every query's best, ties to the smaller id."""
    order = np.argsort(ids)
    at = np.minimum(np.searchsorted(ids[order], query_ids), len(ids) - 1)
    own = np.where(ids[order][at] == query_ids, order[at], -1)
    found = []
    for q, query, members in zip(query_ids, queries, index.top(queries, own, k), strict=True):
        exact = index.vectors[members] @ query
        for m in np.lexsort((ids[members], -exact))[:k]:
            found.append((int(q), int(ids[members[m]]), int(exact[m])))
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the k best other vectors for each row where ``queries`` holds.

    Components are floor(scale * x).  Scores must stay below 2^53, where doubles are exact.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
            .select(F.col(id_col).cast("long").alias("id"), whole.alias("v"),
                    F.coalesce(queries, F.lit(False)).alias("asks"))
            .groupBy("id").agg(F.min(F.struct("v", "asks")).alias("r")).select("id", "r.*")
            .withColumn("width", F.size("v")).where("width > 0"))
    rows = staged(rows)
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, parts = -(-sizes[0] // VECTORS) or 1, -(-sizes[1] // QUERIES) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int")

    # Every block of vectors meets every block of queries.
    indexed = rows.select("id", "v", "width", block.alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = rows.where("asks").select("id", "v", "width", part.alias("part"),
                                      F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
                                      .alias("block"))

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            width = key[0].as_py()
            ids = left["id"].to_numpy()
            index = ImpactIndex(_matrix(left["v"].combine_chunks(), width))
            found = _best(index, ids, _matrix(right["v"].combine_chunks(), width),
                          right["id"].to_numpy(), k)
        columns = list(zip(*found, strict=True)) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    keys = ["width", "block", "part"]
    found = (indexed.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
