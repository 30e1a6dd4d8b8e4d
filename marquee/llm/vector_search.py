"""Exact nearest vectors by inner product, with vector-approximation files.

Each block of vectors is first read as coarse cells, one small number per component.
The cells bound every inner product from above.  Exact vectors are then read from the
highest bound down, until no bound left reaches the k-th best product found: at that
point the result is certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_text_table
from marquee.operators.common import top_k

SCALE = 256  # a component x counts as floor(SCALE * x)
QUERY_BLOCK = 20_000  # queries sent to the tasks at a time
_CELLS = 32
_ROWS = 8_192  # vectors read as one approximation file
_QUERIES = 1_024  # queries compared at a time
_NO_ID = np.iinfo(np.int64).max


def _scaled(vectors: pa.Array, ids: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled vectors by dimension, whole numbers held exactly as doubles."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    starts, ids = np.concatenate([[0], np.cumsum(sizes)[:-1]]), ids.to_numpy(zero_copy_only=False)
    return {
        int(d): (ids[sizes == d], values[starts[sizes == d][:, None] + np.arange(d)]) for d in np.unique(sizes)
    }


class _Best:
    """The k best products of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.queries, self.vectors = ids, vectors
        self.scores, self.ids = np.full((len(ids), k), -np.inf), np.full((len(ids), k), _NO_ID)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], ids], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.ids.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)

    def read(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a block of vectors."""
        low, high = vectors.min(), vectors.max()
        width = max(1.0, np.ceil((high - low + 1) / _CELLS))
        centres = low + (np.floor((vectors - low) / width) + 0.5) * width
        for at in range(0, len(self.queries), _QUERIES):
            rows = np.arange(at, min(at + _QUERIES, len(self.queries)))
            own = self.vectors[rows]
            slack = np.abs(own).sum(axis=1, keepdims=True) * (width / 2)
            bounds = own @ centres.T + slack
            order = np.argsort(-bounds, axis=1)
            done, step = 0, 2 * self.ids.shape[1]
            while len(rows) and done < len(ids):
                near = order[:, done : done + step]
                scores = np.einsum("qd,qnd->qn", own, vectors[near])
                known = np.where(ids[near] == self.queries[rows, None], _NO_ID, ids[near])
                self.offer(rows, np.where(known == _NO_ID, -np.inf, scores), known)
                done += step
                if done >= len(ids):
                    break
                left = np.take_along_axis(bounds, order[:, done : done + 1], axis=1)[:, 0]
                open_ = left >= self.scores[rows, -1]
                rows, own, bounds, order = rows[open_], own[open_], bounds[open_], order[open_]


def _fewest(ids: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``copies`` smallest ids of equal vectors: no query can need more."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    same = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    by = np.argsort(same, kind="stable")
    first = np.concatenate([[True], same[by][1:] != same[by][:-1]])
    place = np.arange(len(by)) - np.maximum.accumulate(np.where(first, np.arange(len(by)), 0))
    keep = np.sort(by[place < copies])
    return ids[keep], vectors[keep]


def _query_blocks(queries: DataFrame, size: int) -> Iterator[pa.Table]:
    rows = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == size:
            yield _table(rows)
            rows = []
    if rows:
        yield _table(rows)


def _table(rows: list) -> pa.Table:
    return pa.table({"id": pa.array([r[0] for r in rows], pa.int64()), "v": pa.array([r[1] for r in rows], pa.list_(pa.float64()))})


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Components count as floor(256 x), so scores are whole numbers; they are exact up to
    2^53.  Ties go to the smaller id.  Rows with the query's own id take no part in its
    result, nor do vectors that are null, empty or hold null or non-finite components,
    or whose length differs.  Queries are sent out ``query_block`` at a time, each time
    over all vectors; a query id should occur once.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(embedding).cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v")).where(
            F.col("vec_id").isNotNull() & (F.size(v) > 0) & finite
        )

    spark, candidates = vectors.sparkSession, usable(vectors)
    result = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for block in _query_blocks(usable(queries), query_block):
        shared = spark.sparkContext.broadcast(_scaled(block["v"].combine_chunks(), block["id"].combine_chunks()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = {d: _Best(ids, own, k) for d, (ids, own) in shared.value.items()}
            for batch in batches:
                for at in range(0, batch.num_rows, _ROWS):
                    part = batch.slice(at, _ROWS)
                    for d, (ids, own) in _scaled(part["v"], part["vec_id"]).items():
                        if d in best:
                            best[d].read(*_fewest(ids, own, k + 1))
            for b in best.values():
                found = b.ids != _NO_ID
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.broadcast_to(b.queries[:, None], found.shape)[found]), pa.array(b.ids[found]),
                     pa.array(b.scores[found].astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

        result = result.unionByName(candidates.mapInArrow(search, result.schema))
    ranked = top_k(result, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = read_text_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
