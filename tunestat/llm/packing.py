"""Packing token sequences into training windows by multiway differencing.

Documents are tokenized and cut where a window is full; what is left of them
is cut into short pieces. Within a pool of pieces, Karmarkar-Karp differencing
keeps partial partitions into windows and always merges the two most uneven
ones, fullest windows of one with emptiest of the other, which leaves windows
of nearly equal length. If the fullest is above capacity, the pool is
partitioned again with one more window.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import load_encoder

PACKED = ("doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long")


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal the items into at most ``windows`` groups of nearly equal size; returns their positions.

    A partial partition lists its groups that are not empty, fullest first.
    """
    order = count()
    spread = lambda groups: groups[0][0] - (groups[-1][0] if len(groups) == windows else 0)
    heap = [(-size, next(order), [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - windows)
        own, other = len(a) - shared, len(b) - shared
        merged = a[:own] + b[:other] + [(x + y, p + q) for (x, p), (y, q) in zip(a[own:], reversed(b[other:]))]
        merged.sort(key=lambda group: -group[0])
        heapq.heappush(heap, (-spread(merged), next(order), merged))
    return [items for _, items in heap[0][2]] if heap else []


def partition_pool(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups within capacity; one more window whenever the fullest exceeds it."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = difference(sizes, windows)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return groups
        windows += 1


def text_groups(batches, size: int = 4 << 20):
    """Ids and texts of the rows, about ``size`` characters at a time."""
    keys, texts, total = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            texts.append(text.as_py() or "")
            total += len(texts[-1])
            if total >= size:
                yield keys, texts
                keys, texts, total = [], [], 0
    if keys:
        yield keys, texts


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, piece_tokens: int = 128, end_id: int = 0, pool_pieces: int = 1024) -> DataFrame:
    """Pieces of tokenized documents with their place in sequences of at most ``capacity`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), tokens
    (its ids as little-endian 32-bit integers), doc_tokens, sequence_id and
    offset (tokens before it in its sequence). Every document ends with
    ``end_id``, so null and empty texts have one token. Each task packs the
    rows it reads, pool by pool, and nothing is shuffled. Repeated rows are
    packed as often as they occur; a null id is kept.
    """

    def packed(batches):
        encoder, ending = load_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        number = count(TaskContext.get().partitionId() << 36)
        pool: list[tuple] = []

        def table(rows):
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   names=["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])

        def settle():
            rows = []
            for group in partition_pool([len(p[2]) // 4 for p in pool], capacity):
                sequence, offset = next(number), 0
                for i in group:
                    rows.append((*pool[i], sequence, offset))
                    offset += len(pool[i][2]) // 4
            pool.clear()
            return table(rows)

        for keys, texts in text_groups(batches):
            full = []
            for key, ids in zip(keys, encoder.ids(texts)):
                tokens = ids.astype("<u4", copy=False).tobytes() + ending
                total, start = len(tokens) // 4, 0
                while total - start >= capacity:
                    full.append((key, start, tokens[4 * start:4 * (start + capacity)], total, next(number), 0))
                    start += capacity
                for at in range(start, total, piece_tokens):
                    pool.append((key, at, tokens[4 * at:4 * (at + piece_tokens)], total))
                if len(pool) >= pool_pieces:
                    yield settle()
            if full:
                yield table(full)
        if pool:
            yield settle()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(packed, PACKED)
