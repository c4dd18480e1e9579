"""Test passages inside training texts, found with an FM-index for each shard of documents.

Every batch of documents that a task reads is a shard. Its words become
numbers; stretches that cannot hold a test phrase, because too few words in a
row occur in any of them, are left out of the index. All phrases are searched
backwards at once through the ranks of a wavelet matrix, their occurrences are
located from sampled suffix positions, and overlapping ones merge into spans.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: 0-9, small letters and all bytes above ASCII are parts of words, capitals become small, the rest are gaps.
WORD_BYTES = bytes(c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else c + 32 if 65 <= c <= 90 else 32
                   for c in range(256))
SPANS = "array<struct<start: int, end: int>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class Phrases:
    """The distinct windows of test items as rows of word numbers, and the items each belongs to."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        owners: defaultdict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[start:start + window])].add(item)
        self.items = [sorted(found) for found in owners.values()]
        self.numbers: dict[bytes, int] = {}
        for word in chain.from_iterable(owners):
            self.numbers.setdefault(word, len(self.numbers) + 1)
        self.sizes = np.fromiter(map(len, owners), np.int64, len(owners))
        self.words = np.zeros((len(owners), window), np.int64)
        for row, phrase in enumerate(owners):
            self.words[row, :len(phrase)] = [self.numbers[w] for w in phrase]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sorted suffixes by prefix doubling; each 0 ends a stretch and differs from all others."""
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps), text + gaps.sum())
    reach = 1
    while True:
        ahead = np.zeros(len(text), np.int64)
        ahead[:-reach] = rank[reach:] + 1
        distinct, rank = np.unique(rank * (len(text) + int(rank.max()) + 2) + ahead, return_inverse=True)
        if len(distinct) == len(text):
            return np.argsort(rank)
        reach *= 2


class WaveletMatrix:
    """Ranks and symbols of a sequence, one bit of the alphabet at a time."""

    def __init__(self, symbols: np.ndarray, highest: int):
        self.levels = []
        for bit in range(max(1, highest.bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(ones)), int((~ones).sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            end = np.where(high, zeros + ones[end], end - ones[end])
        return end - start

    def symbol(self, place: np.ndarray) -> np.ndarray:
        found = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            high = ones[place + 1] > ones[place]
            place = np.where(high, zeros + ones[place], place - ones[place])
            found |= high.astype(np.int64) << bit
        return found


class FMIndex:
    """Counts and locates phrases in a sequence of word numbers whose stretches end with 0."""

    def __init__(self, text: np.ndarray, highest: int, step: int = 8):
        order = suffix_array(text)
        self.matrix = WaveletMatrix(text[order - 1], highest)
        counts = np.bincount(text, minlength=highest + 1)
        self.before = np.cumsum(counts) - counts
        starts = np.append(True, text[:-1] == 0)[order]
        self.sampled = np.where(starts | (order % step == 0), order, -1)

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase."""
        low = np.zeros(len(phrases.sizes), np.int64)
        high = np.full(len(phrases.sizes), len(self.sampled), np.int64)
        for back in range(1, phrases.words.shape[1] + 1):
            live = np.flatnonzero((phrases.sizes >= back) & (low < high))
            word = phrases.words[live, phrases.sizes[live] - back]
            low[live], high[live] = (self.before[word] + self.matrix.rank(word, end[live]) for end in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back word by word to the next sampled one."""
        found, rows, steps = np.full(len(rows), -1), rows.copy(), 0
        todo = np.arange(len(rows))
        while len(todo):
            place = self.sampled[rows[todo]]
            found[todo[place >= 0]] = place[place >= 0] + steps
            todo, steps = todo[place < 0], steps + 1
            word = self.matrix.symbol(rows[todo])
            rows[todo] = self.before[word] + self.matrix.rank(word, rows[todo])
        return found


def shard_hits(texts: list[list[bytes]], phrases: Phrases) -> tuple[list[list[dict]], list[list[str]]]:
    """The merged spans of words inside any phrase, and the items found, for each text of a shard."""
    spans, items = [[] for _ in texts], [set() for _ in texts]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if len(phrases.sizes) and sizes.sum():
        known = (chain(map(phrases.numbers.get, words, repeat(0)), (0,)) for words in texts)
        text = np.fromiter(chain.from_iterable(known), np.int64, int(sizes.sum()) + len(texts))
        first = np.cumsum(sizes + 1) - (sizes + 1)
        ends = np.flatnonzero(text == 0)
        length = np.diff(ends, prepend=-1) - 1
        kept = np.flatnonzero(np.repeat(length >= phrases.sizes.min(), length + 1))
        if len(kept):
            index = FMIndex(text[kept], len(phrases.numbers))
            low, high = index.search(phrases)
            times = np.maximum(high - low, 0)
            phrase = np.repeat(np.arange(len(times)), times)
            rows = np.repeat(low, times) + np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times)
            start = kept[index.locate(rows)]
            owner = np.searchsorted(first, start, "right") - 1
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + phrases.sizes[phrase], -1)
            hit = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
            for begin, end in zip(np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)):
                row = int(np.searchsorted(first, begin, "right")) - 1
                spans[row].append({"start": int(begin - first[row]), "end": int(end - first[row])})
            for row, which in np.unique(np.stack([owner, phrase], axis=1), axis=0):
                items[row].update(phrases.items[which])
    return spans, [sorted(found) for found in items]


def _scan(rows: DataFrame, phrases) -> DataFrame:
    kinds = {"n_words": pa.int64(), "spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
             "items": pa.list_(pa.string())}

    def searched(batches):
        for batch in batches:
            texts = [words_of(t.as_py()) for t in batch.column(2)]
            found = (list(map(len, texts)), *shard_hits(texts, phrases.value))
            yield pa.record_batch([batch.column(0), batch.column(1), *map(pa.array, found, kinds.values())],
                                  names=["id", "text_hash", *kinds])

    return rows.mapInArrow(searched, f"id long, text_hash long, n_words long, spans {SPANS}, items array<string>")


def _joined_spans(spans):
    """Overlapping and touching spans as one."""
    last = lambda done: F.element_at(done, -1)
    longer = lambda done, new: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
        last(done)["start"].alias("start"), F.greatest(last(done)["end"], new["end"]).alias("end"))))
    add = lambda done, new: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= new["start"]),
                                   longer(done, new)).otherwise(F.concat(done, F.array(new)))
    return F.aggregate(F.array_sort(spans), F.lit([]).cast(SPANS), add)


def _phrase_parts(spark: SparkSession, benchmark: DataFrame, item_col: str, item_text_col: str, window: int,
                  part_bytes: int) -> list:
    """The phrases of the test items, broadcast in parts of about ``part_bytes`` of their texts."""
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    found = []
    for part in range(parts):
        some = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        found.append(spark.sparkContext.broadcast(Phrases([tuple(r) for r in some.collect()], window)))
    return found


def benchmark_share(spark: SparkSession, text: Column, benchmark: DataFrame, item_col: str = "item_id",
                    item_text_col: str = "text", window: int = 13, part_bytes: int = 4 << 20) -> Column:
    """``struct<n_words: long, n_hit: long>``: words of each text, and those inside test phrases.

    For filters: it judges every row where it is read, whatever its id. The
    phrases are those of ``benchmark_hits``; null and wordless texts have no words.
    """
    parts = _phrase_parts(spark, benchmark, item_col, item_text_col, window, part_bytes)
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64())])

    def counted(texts: pa.Array) -> pa.Array:
        words = [words_of(t.as_py()) for t in texts]
        hit: list[set[int]] = [set() for _ in words]
        for part in parts:
            for own, spans in zip(hit, shard_hits(words, part.value)[0]):
                own.update(*(range(s["start"], s["end"]) for s in spans))
        return pa.array([{"n_words": len(w), "n_hit": len(h)} for w, h in zip(words, hit)], kind)

    return F.arrow_udf(counted, "n_words long, n_hit long").asNondeterministic()(text.cast("string"))


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                   part_bytes: int = 4 << 20) -> DataFrame:
    """Where ``window`` words in a row of a test item, or all of a shorter item, stand in each document.

    Returns id, text_hash, n_words, spans (word positions, merged, end
    exclusive) and items (sorted as text), one row for each row of ``docs``.
    Null and wordless texts have no words and no spans; null items and items
    without words find nothing. Test items are sent to the tasks in parts of
    about ``part_bytes``; with several parts, each is a scan of its own and
    the spans of equal rows are joined.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).cast("string").alias("text"))
    scans = [_scan(rows, phrases) for phrases in _phrase_parts(spark, benchmark, item_col, item_text_col, window, part_bytes)]
    if len(scans) == 1:
        return scans[0]
    every = scans[0]
    for scan in scans[1:]:
        every = every.unionByName(scan)
    found = (every.groupBy(F.struct("id", "text_hash").alias("row"))
             .agg(F.first("n_words").alias("n_words"), _joined_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return (rows.select(F.struct("id", "text_hash").alias("own")).join(found, F.col("own").eqNullSafe(F.col("row")))
            .select("row.*", "n_words", "spans", "items"))
