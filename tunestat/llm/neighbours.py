"""Exact nearest neighbours by a block matrix join with int8 product tiles.

Queries and candidates are packed into blocks, and every pair of blocks is a
tile. Within a tile, vectors rounded to int8 give distances that are off by no
more than the known rounding errors of both vectors. Only pairs that may still
be among the nearest are computed again in double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = "block long, ids array<long>, vectors binary, size int"


class Rounded:
    """int8 vectors with their scales, the lengths of the rounded vectors and of what rounding lost."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        self.steps = np.rint(vectors / self.scale).astype(np.int8)
        near = self.steps * self.scale
        self.squares = (near * near).sum(axis=1)
        self.lost = np.linalg.norm(vectors - near, axis=1)


def tile_neighbours(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The k nearest vectors of a tile for each query as (distance, id), nearest first, ties to the smaller id.

    int8 products are summed in 32-bit floats, which hold them exactly up to
    1,040 dimensions; beyond, in 64-bit ones.
    """
    a, b = Rounded(queries), Rounded(vectors)
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    products = (a.steps.astype(kind) @ b.steps.astype(kind).T).astype(np.float64) * a.scale * b.scale.T
    squares = a.squares[:, None] + b.squares
    # The rounding of the sums themselves stays far below this share of the vectors' lengths.
    about = np.sqrt(np.maximum(squares - 2 * products, 0))
    error = a.lost[:, None] + b.lost + 1e-7 * np.sqrt(squares)
    own = query_ids[:, None] == ids
    upper = np.where(own, np.inf, about + error)
    limit = np.partition(upper, k - 1, axis=1)[:, k - 1] if k < len(ids) else np.full(len(queries), np.inf)
    maybe = (about - error <= limit[:, None]) & ~own
    for query, row in enumerate(maybe):
        rows = np.flatnonzero(row)
        distance = np.sqrt(((vectors[rows] - queries[query]) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], distance))[:k]
        yield int(query_ids[query]), list(zip(distance[best].tolist(), ids[rows][best].tolist()))


def packed_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Vectors of one length together in blocks of at most ``block_rows``, as 64-bit floats."""

    def packed(batches):
        for batch in batches:
            whole = batch.column(1)
            sizes = np.diff(whole.offsets.to_numpy())
            flat, starts = whole.values.to_numpy(), whole.offsets.to_numpy()[:-1]
            ids = batch.column(0).to_numpy()
            for size in np.unique(sizes):
                members = np.flatnonzero(sizes == size)
                for low in range(0, len(members), block_rows):
                    some = members[low:low + block_rows]
                    vectors = flat[starts[some][:, None] + np.arange(size)]
                    yield pa.record_batch([pa.array([int(ids[some[0]])]), pa.array([ids[some]], pa.list_(pa.int64())),
                                           pa.array([vectors.tobytes()], pa.binary()), pa.array([size], pa.int32())],
                                          names=["block", "ids", "vectors", "size"])

    return rows.mapInArrow(packed, BLOCK)


def nearest_neighbours(rows: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, query_block: int = 512, block_rows: int = 4096, lanes: int | None = None) -> DataFrame:
    """``query_id, rank, id, score``: the k nearest other rows of every query row by Euclidean distance.

    Ties go to the smaller id; with fewer candidates all are returned.
    Vectors that are null, zero, or hold null or non-finite values take no
    part, as rows without an id; only vectors of equal length are compared.
    Rows repeating an id are candidates each, but never of a query with their
    id. Candidates are dealt into ``lanes`` (64, or more if these would hold over
    eight blocks each), and each lane meets every block of queries.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    valid = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")).where(sound)
    asked = valid.where("asks").select("id", "vector")
    candidates, questions = valid.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, lanes = max(1, -(-questions // query_block)), lanes or max(64, -(-candidates // (8 * block_rows)))
    queries = packed_blocks(asked.repartition(blocks, "id"), query_block)
    tiles = (packed_blocks(valid.select("id", "vector"), block_rows)
             .withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)))
             .join(queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"), "size",
                                  F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), ["lane", "size"])
             .select("size", "query_ids", "queries", "ids", "vectors"))

    def searched(batches):
        best: dict[int, list[tuple[float, int]]] = {}

        def table():
            rows = [(query, *pair) for query, pairs in best.items() for pair in pairs]
            best.clear()
            columns = list(zip(*rows)) if rows else [[], [], []]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64()))],
                                   names=["query_id", "score", "id"])

        for batch in batches:
            for size, query_ids, queries, ids, vectors in zip(*batch.columns):
                shape = (-1, size.as_py())
                found = tile_neighbours(np.frombuffer(queries.as_buffer()).reshape(shape), query_ids.values.to_numpy(),
                                        np.frombuffer(vectors.as_buffer()).reshape(shape), ids.values.to_numpy(), k)
                for query, pairs in found:
                    best[query] = heapq.nsmallest(k, heapq.merge(best.get(query, []), pairs))
                if len(best) > 100_000:
                    yield table()
        yield table()

    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (tiles.mapInArrow(searched, "query_id long, score double, id long")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
