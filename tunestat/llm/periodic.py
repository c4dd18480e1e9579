"""Finding stretches of words that repeat with a fixed period, and cutting them to one period.

A run is a stretch of consecutive words in which words ``q`` apart are equal,
``q`` being its smallest period, and which no neighbouring word extends.

- Periods below eight words are found by comparing the texts with themselves
  at each lag.
- Longer ones are found through minimizers, one scale for each doubling of the
  period. At a scale for periods from ``w`` to ``2w - 1``, every word gets a
  hash of the ``2w`` words from it on, and the smallest hash of every window of
  ``w`` words marks a place. Inside a run of four periods such places return at
  period distance, and no equal hash lies between them. Each pair of
  neighbouring places with equal hashes seeds a stretch, which is extended by
  comparing the words themselves, so the hashes only choose where to look.

Many texts are searched at once as one array of word numbers, with a number of
its own after each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods below this are found by comparing lags.
SHORT = 8
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
PERIODIC = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scattered 64-bit hashes, from 1 on."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) | np.uint64(1)


def _window_extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The extreme of every window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring equal minimizers that are ``width`` to ``2 * width - 1`` apart."""
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(width - 1, np.uint64)
    lowest = np.concatenate([edge, _window_extreme(grams, width, np.minimum), edge])
    places = np.flatnonzero(grams == _window_extreme(lowest, width, np.maximum))
    places = places[np.argsort(grams[places], kind="stable")]
    away = np.diff(places)
    near = (grams[places[1:]] == grams[places[:-1]]) & (away >= width) & (away < 2 * width)
    at, away = places[:-1][near], away[near]
    order = np.argsort(at)
    return at[order], away[order]


def _equal_ahead(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal the word ``period`` after them."""
    found, size = 0, 64
    while True:
        if step > 0:
            low, high = at + found, min(at + found + size, len(words) - period)
        else:
            low, high = max(0, at - found - size + 1), at - found + 1
        if low >= high:
            return found
        same = words[low:high] == words[low + period:high + period]
        if not same.all():
            return found + int(np.argmin(same[::step]))
        found, size = found + high - low, 2 * size


def find_runs(words: np.ndarray, starts: np.ndarray, least: int = 6, times: int = 4) -> dict[tuple[int, int], int]:
    """The smallest period of every run in ``words``, by its start and length.

    A run has ``times`` periods (4 or more) and ``least`` words at least.
    ``words`` holds texts, longest first, each followed by a number that occurs
    once; ``starts`` says where they begin, and ends with the length of ``words``.
    """
    runs: dict[tuple[int, int], int] = {}
    sizes = np.diff(starts) - 1

    def keep(start: int, length: int, period: int):
        if length >= max(least, times * period):
            runs[start, length] = min(period, runs.get((start, length), period))

    def searched(period: int) -> int:
        """Where the texts end that are long enough for a run of this period."""
        return int(starts[np.searchsorted(-sizes, -times * period, side="right")])

    for period in range(1, SHORT):
        part = words[:searched(period)]
        same = np.concatenate([[False], part[period:] == part[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        first, lengths = edges[::2], edges[1::2] - edges[::2] + period
        for i in np.flatnonzero(lengths >= max(least, times * period)).tolist():
            keep(int(first[i]), int(lengths[i]), period)

    grams, held, width = _mixed(words.astype(np.uint64)), 1, 1
    while (end := min(searched(width), len(grams))) > held:
        grams = _mixed(grams[:end - held] * np.uint64(0x9E3779B97F4A7C15) + grams[held:end])
        held *= 2  # each hash covers twice the width now
        if width >= SHORT:
            reached: dict[int, int] = {}
            for at, period in zip(*(values.tolist() for values in _seeds(grams, width))):
                if at >= reached.get(period, 0):  # else the seed lies in the stretch found last
                    before, after = (_equal_ahead(words, at, period, step) for step in (-1, 1))
                    reached[period] = at + after
                    if after:
                        keep(at - before + 1, before + after - 1 + period, period)
        width *= 2
    return runs


def runs_of_texts(texts: list[list[bytes]], least: int = 6, times: int = 4) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of the runs of each text, given as words, by start and period."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    parts = []
    for i in order:
        parts += [np.fromiter(map(numbers.setdefault, texts[i], fresh), np.int64, len(texts[i])), np.array([-1 - i])]
    starts = np.cumsum([0, *(len(texts[i]) + 1 for i in order)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if order:
        for (start, length), period in find_runs(np.concatenate(parts), starts, least, times).items():
            own = int(np.searchsorted(starts, start, side="right")) - 1
            found[order[own]].append((start - int(starts[own]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run holds after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def text_groups(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of the rows, about ``size`` bytes at a time; a null text has no words."""
    keys, texts, total = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            keys.append(key)
            texts.append(text.split())
            total += len(text)
            if total >= size:
                yield keys, texts
                keys, texts, total = [], [], 0
    if keys:
        yield keys, texts


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6,
                  times: int = 4) -> DataFrame:
    """``id, n_words, runs, collapsed``: the runs of each whole text and the text cut to one period of each.

    Words stand between ASCII white space. A run has at least ``least`` words
    and ``times`` periods (4 or more). ``runs`` lists word numbers from 0,
    by start and then period; ``collapsed`` joins the kept words by single
    spaces. Null and empty texts have no words and no runs. Repeated rows and
    ids each give their own row, a null id is kept, and other columns are not
    read. Nothing is shuffled; a task holds about four megabytes of texts at a
    time, or one longer text.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_groups(batches):
            found = runs_of_texts(texts, least, times)
            rows = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(map(len, texts), pa.int64()),
                                   pa.array(rows, RUNS), pa.array(map(collapse, texts, found), pa.binary())],
                                  names=["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(searched, PERIODIC).withColumn("collapsed", F.col("collapsed").cast("string"))
