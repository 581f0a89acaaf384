"""Exact top-k inner products by aggregation of sorted lists without random access.

Each dimension is a list of the candidates, sorted by value, and read from the end
that adds most to a query's score.  The next entries of every list are read in steps,
for all queries of a group at once.  What has been read gives every candidate a lower
and an upper bound; candidates that cannot reach a query's k-th best lower bound are
closed.  Reading stops when few candidates are open, or when a step closes hardly any,
as with dense vectors, whose bounds meet only near the ends of the lists.  The
candidates still open get their final scores by one matrix product.

Candidates and queries are dealt into blocks of bounded size, each pair of blocks is
one group, and the best of all blocks are merged.

Rows whose id or vector is null, or whose vector holds a null or a non-finite
component, take no part.  Shorter vectors count as padded with zeros.  A query is
compared with every row but its own, so a repeated row is found by its copies and
asks once for each of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

CANDIDATES = 8192
QUERIES = 512
LEAST_BLOCKS = 48
# Lists are read to this part first, then twice as far, while a step closes a tenth of the open pairs.
FIRST_PART = 32


class SortedLists:
    """The candidates of a block with each dimension's order; whole numbers as floats."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)
        self.place = np.empty_like(self.order)
        np.put_along_axis(self.place, self.order, np.arange(len(vectors))[:, None], axis=0)

    def _read(self, sums: np.ndarray, start: int, end: int, rising: np.ndarray, falling: np.ndarray) -> None:
        """Add the entries at these depths: from the top for positive weights, from the bottom for negative ones."""
        n = len(self.vectors)
        for j in range(self.vectors.shape[1]):
            sums[self.order[n - end : n - start, j]] += np.outer(self.sorted[n - end : n - start, j], rising[j])
            sums[self.order[start:end, j]] += np.outer(self.sorted[start:end, j], falling[j])

    def open_pairs(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Which candidates may be among the k best of each query: one row a candidate, one column a query."""
        n = len(self.vectors)
        rising, falling = np.maximum(queries, 0).T, np.minimum(queries, 0).T
        sums = np.zeros((n, len(queries)), dtype=queries.dtype)
        inside = ~own
        start, end, before = 0, max(1, n // FIRST_PART), inside.sum()
        while n > k + 1 and end < n:
            self._read(sums, start, end, rising, falling)
            above = (self.place < n - end).astype(queries.dtype)
            below = (self.place >= end).astype(queries.dtype)
            least = sums + above @ (self.sorted[0][:, None] * rising) + below @ (self.sorted[-1][:, None] * falling)
            least[own] = -np.inf
            most = sums + above @ (self.sorted[n - end][:, None] * rising) + below @ (self.sorted[end - 1][:, None] * falling)
            inside &= most >= np.partition(least, n - k, axis=0)[n - k]
            left = inside.sum()
            if left <= 4 * k * len(queries) or 10 * (before - left) < before:
                break
            start, end, before = end, 2 * end, left
        return inside

    def best(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query, candidate and score of each query's k best candidates, ties to the smaller id."""
        inside = self.open_pairs(queries, own, k)
        rows = np.flatnonzero(inside.any(axis=1))
        scores = np.where(inside[rows], self.vectors[rows] @ queries.T, -np.inf)
        if len(rows) > k:
            # All that equal the k-th best score stay until ids decide.
            scores[scores < np.partition(scores, len(rows) - k, axis=0)[len(rows) - k]] = -np.inf
        at, asked = np.nonzero(scores > -np.inf)
        found = scores[at, asked]
        order = np.lexsort((rows[at], ids[rows[at]], -found, asked))
        asked, at, found = asked[order], rows[at[order]], found[order]
        first = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
        return asked[first], at[first], found[first].astype(np.int64)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    lengths = vectors.map(len).to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.concatenate(vectors.to_numpy())
    return out


def _exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in the shortest float type that holds every sum of products without rounding."""
    largest = math.prod(float(np.abs(m).max(initial=0)) for m in matrices) * max(matrices[0].shape[1], 1)
    if 4 * largest >= 2**53:
        raise ValueError("components are too large for exact scores; use a smaller scale")
    return [m.astype(np.float32 if 4 * largest < 2**24 else np.float64) for m in matrices]


def nearest(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row whose vec_id is divisible by ``every``: its k best rows by inner product.

    Components are turned into floor(scale * x) first.  Columns: query_id, rank
    (from 1), vec_id, score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite).select("vec_id", whole.alias("vector"))
    usable = materialize(usable.withColumn("row", F.monotonically_increasing_id()), "vectors")
    asked = usable.where(F.col("vec_id") % every == 0)
    blocks = max(LEAST_BLOCKS, math.ceil(usable.count() / CANDIDATES))
    query_blocks = max(1, math.ceil(asked.count() / QUERIES))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.withColumn("block", block(blocks)).withColumn("asks", all_of(query_blocks))
    queries = asked.withColumn("asks", block(query_blocks)).withColumn("block", all_of(blocks))

    def search(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_row", "query_id", "row", "vec_id", "score"]
        if rows.empty or asks.empty:
            return pd.DataFrame({name: [] for name in columns}, dtype="int64")
        width = max(rows["vector"].map(len).max(), asks["vector"].map(len).max())
        candidates, wanted = _exact(_matrix(rows["vector"], width), _matrix(asks["vector"], width))
        own = rows["row"].to_numpy()[:, None] == asks["row"].to_numpy()
        asked, at, scores = SortedLists(candidates).best(wanted, own, rows["vec_id"].to_numpy(), k)
        query, found = asks.iloc[asked], rows.iloc[at]
        values = (query["row"], query["vec_id"], found["row"], found["vec_id"], scores)
        return pd.DataFrame({name: np.asarray(v) for name, v in zip(columns, values, strict=True)})

    keys = ("block", "asks")
    partial = (
        candidates.groupBy(*keys)
        .cogroup(queries.groupBy(*keys))
        .applyInPandas(search, "query_row long, query_id long, row long, vec_id long, score long")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
