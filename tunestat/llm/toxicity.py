"""Toxicity scores from a small bidirectional GRU over character and word inputs.

Each word gives two kinds of input: how much more often the word itself, and
its runs of four characters, occur in toxic than in other training texts. The
network reads windows of words in both directions, pools them with attention
and is trained in numpy. All overlapping windows of a text are scored, and a
text is as toxic as its worst window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import bounded_sample

WINDOW, STRIDE = 64, 48
HIDDEN, INPUTS = 8, 4
GRAM_BITS = 18
#: Small letters stay, capitals become small, all bytes above ASCII stay, the rest is a gap.
WORD_BYTES = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


def char_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of four characters of every word, and where each word's runs begin."""
    buffer = np.frombuffer(b"  " + b"   ".join(words) + b" ", np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 3) - (sizes + 3)
    codes = buffer[:-3] | buffer[1:-2] << 8 | buffer[2:-1] << 16 | buffer[3:] << 24
    within = np.ones(len(buffer), bool)
    for back in (1, 2, 3):
        within[starts + sizes + 3 - back] = False
    hashes = (codes * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    return hashes[within[:-3]], np.cumsum(sizes) - sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


class Evidence:
    """Log-odds of toxic training texts for words and character runs, shrunk towards 0 when rare."""

    def __init__(self, texts: list[list[bytes]], toxic: np.ndarray, weight: float = 4.0):
        share = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
        odds = np.log(share / (1 - share))
        shrunk = lambda hit, rest: np.log((hit + weight * share) / (rest + weight * (1 - share))) - odds
        distinct = [sorted(set(words)) for words in texts]
        hit = Counter(chain.from_iterable(w for w, y in zip(distinct, toxic) if y))
        rest = Counter(chain.from_iterable(w for w, y in zip(distinct, toxic) if not y))
        odds_of = {w: float(shrunk(hit[w], rest[w])) for w in hit.keys() | rest.keys()}
        self.words = {w: v for w, v in odds_of.items() if abs(v) > 0.5}
        counts = np.zeros((2, 1 << GRAM_BITS), np.float32)
        for words, y in zip(distinct, toxic):
            if words:
                counts[int(y), np.unique(char_runs(words)[0])] += 1
        self.runs = shrunk(counts[1], counts[0]).astype(np.float32)

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """Word log-odds, and the largest, mean and smallest log-odds of its character runs."""
        out = np.zeros((len(words), INPUTS), np.float32)
        if words:
            hashes, starts = char_runs(words)
            odds = self.runs[hashes]
            out[:, 0] = np.fromiter(map(self.words.get, words, repeat(0.0)), np.float32, len(words))
            out[:, 1] = np.maximum.reduceat(odds, starts)
            out[:, 2] = np.add.reduceat(odds, starts) / np.fromiter(map(len, words), np.float32, len(words))
            out[:, 3] = np.minimum.reduceat(odds, starts)
        return out


class Windows:
    """All overlapping windows of some texts, as positions in a table of their distinct words."""

    def __init__(self, texts: list[list[bytes]]):
        ids: defaultdict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        numbers = np.fromiter(map(ids.__getitem__, chain.from_iterable(texts)), np.int32)
        self.words = list(ids)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
        self.text = np.repeat(np.arange(len(texts)), count)
        self.first = np.cumsum(count) - count
        offset = (np.arange(len(self.text)) - self.first[self.text]) * STRIDE
        start = (np.cumsum(sizes) - sizes)[self.text] + offset
        place = np.arange(WINDOW)
        self.used = place < (sizes[self.text] - offset)[:, None]
        padded = np.append(numbers, np.zeros(WINDOW, np.int32))
        self.rows = padded[np.minimum(start[:, None] + place, len(padded) - 1)]


class Network:
    """Bidirectional GRU, attention pooling and a logistic output."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {"b": np.float32([-1.0]), "w": draw(2 * HIDDEN), "v": draw(2 * HIDDEN)}
        for side in "fb":
            self.p |= {"W" + side: draw(INPUTS, 3 * HIDDEN), "U" + side: draw(HIDDEN, 3 * HIDDEN),
                       "c" + side: np.zeros(3 * HIDDEN, np.float32)}

    def _read(self, table, rows, used, side, trace=None):
        """The states after each step, in reading order; pads leave a state as it was."""
        k, u = HIDDEN, self.p["U" + side]
        state, states = np.zeros((len(rows), k), np.float32), np.empty((rows.shape[1], len(rows), k), np.float32)
        for t in range(rows.shape[1]):
            x, g = table[rows[:, t]], state @ u
            zr = _sigmoid(x[:, :2 * k] + g[:, :2 * k])
            z, r = zr[:, :k], zr[:, k:]
            n = np.tanh(x[:, 2 * k:] + r * g[:, 2 * k:])
            if trace is not None:
                trace.append((state, z, r, n, g[:, 2 * k:]))
            state = np.where(used[:, t, None], n + z * (state - n), state)
            states[t] = state
        return states

    def tables(self, inputs) -> dict[str, np.ndarray]:
        """What each input adds to the gates, for both reading directions."""
        return {side: inputs @ self.p["W" + side] + self.p["c" + side] for side in "fb"}

    def forward(self, tables, rows, used, trace=None):
        """The logit of every window."""
        ahead = self._read(tables["f"], rows, used, "f", None if trace is None else trace.setdefault("f", []))
        back = self._read(tables["b"], rows[:, ::-1], used[:, ::-1], "b",
                          None if trace is None else trace.setdefault("b", []))[::-1]
        states = np.concatenate([ahead, back], axis=2)
        weight = np.where(used.T, states @ self.p["v"], -1e9)
        weight = np.exp(weight - weight.max(axis=0)) * used.T
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tb,tbk->bk", weight, states)
        if trace is not None:
            trace |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["w"] + self.p["b"][0]

    def logits(self, inputs, windows: Windows) -> np.ndarray:
        tables = self.tables(inputs)
        return np.concatenate([self.forward(tables, windows.rows[i:i + 1024], windows.used[i:i + 1024])
                               for i in range(0, len(windows.rows), 1024)])

    def gradients(self, inputs, rows, used, wanted, cost):
        """Gradients of the weighted logistic loss."""
        trace: dict = {}
        slope = ((_sigmoid(self.forward(self.tables(inputs), rows, used, trace)) - wanted) * cost / len(rows)).astype(np.float32)
        states, weight, k = trace["states"], trace["weight"], HIDDEN
        out = {"b": slope.sum(keepdims=True), "w": trace["pooled"].T @ slope}
        d_pooled = slope[:, None] * self.p["w"]
        d_weight = np.einsum("tbk,bk->tb", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        out["v"] = np.einsum("tb,tbk->k", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["v"]
        for side, d_side, seen, on in (("f", d_states[:, :, :k], rows, used),
                                       ("b", d_states[::-1, :, k:], rows[:, ::-1], used[:, ::-1])):
            u, d_u = self.p["U" + side], np.zeros_like(self.p["U" + side])
            d_w, d_c, d_state = np.zeros_like(self.p["W" + side]), np.zeros(3 * k, np.float32), 0
            for t in range(rows.shape[1] - 1, -1, -1):
                state, z, r, n, gate = trace[side][t]
                d_state = d_state + d_side[t]
                d_new = d_state * on[:, t, None]
                d_n = d_new * (1 - z) * (1 - n * n)
                d_zr = np.concatenate([d_new * (state - n) * z * (1 - z), d_n * gate * r * (1 - r)], axis=1)
                d_x, d_g = np.concatenate([d_zr, d_n], axis=1), np.concatenate([d_zr, d_n * r], axis=1)
                d_u += state.T @ d_g
                d_w += inputs[seen[:, t]].T @ d_x
                d_c += d_x.sum(axis=0)
                d_state = d_state - d_new + d_new * z + d_g @ u.T
            out |= {"U" + side: d_u, "W" + side: d_w, "c" + side: d_c}
        return out


class ToxicityModel:
    """Evidence tables and network; ``score`` gives the toxicity of whole texts."""

    def __init__(self, evidence: Evidence, network: Network):
        self.evidence, self.network = evidence, network

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """0 to 1 for each text: its worst window; a text without words is one empty window."""
        if not texts:
            return np.zeros(0)
        windows = Windows(texts)
        inputs = self.evidence.inputs(windows.words or [b"x"])
        logits = self.network.logits(inputs, windows).astype(np.float64)
        return _sigmoid(np.maximum.reduceat(logits, windows.first))


def fit(texts: list[list[bytes]], toxic: np.ndarray, epochs: int = 8, seed: int = 3) -> ToxicityModel:
    """Train on whole texts; a text teaches through its worst window, chosen anew every third epoch.

    The evidence for one half of the texts comes from the other half, so the
    network never learns from words whose odds were set by the same text.
    """
    network, rng = Network(seed), np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    sets = []
    for own, other in ((order[::2], order[1::2]), (order[1::2], order[::2])):
        if len(own) and len(other):
            windows = Windows([texts[i] for i in own])
            inputs = Evidence([texts[i] for i in other], toxic[other]).inputs(windows.words or [b"x"])
            sets.append((windows, inputs, toxic[own].astype(np.float32)))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    worst = [np.zeros(0, int) for _ in sets]
    for epoch in range(epochs if toxic.any() and not toxic.all() else 0):
        for number, (windows, inputs, wanted) in enumerate(sets):
            if epoch % 3 == 0:
                logit = (network.logits(inputs, windows) if epoch
                         else (inputs[:, :2].sum(axis=1)[windows.rows] * windows.used).max(axis=1))
                worst[number] = np.lexsort((-logit, windows.text))[windows.first]
            clean = rng.choice(len(windows.rows), len(wanted))[wanted == 0]
            clean = clean[wanted[windows.text[clean]] == 0]
            mixed = rng.permutation(np.concatenate([worst[number], clean]))
            for part in np.array_split(mixed, max(1, len(mixed) // 128)):
                y = wanted[windows.text[part]]
                step += 1
                found = network.gradients(inputs, windows.rows[part], windows.used[part], y, 1 + 2 * y)
                for name, slope in found.items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    network.p[name] -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return ToxicityModel(Evidence(texts, toxic), network)


def learn_toxicity(rows: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   max_rows: int = 4_000) -> ToxicityModel:
    """Train on about ``max_rows`` of the labelled rows, which come to the driver; null labels are left out.

    Copies of a text with the same label come as one row, however many there are.
    """
    labelled = rows.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("double").alias("toxic"))
    labelled = labelled.where(F.col("toxic").isNotNull() & ~F.isnan("toxic"))
    sample = bounded_sample(labelled, F.coalesce("text", F.lit("")), max_rows).distinct().collect()
    return fit([words_of(r["text"]) for r in sample], np.array([r["toxic"] > 0.5 for r in sample], bool))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, 0 to 1; null, empty and wordless texts are scored as an empty window."""

    def scored(texts: pa.Array) -> pa.Array:
        out, part, size = [], [], 0
        for text in texts:
            part.append(words_of(text.as_py()))
            size += len(part[-1])
            if size > 200_000:
                out.append(model.score(part))
                part, size = [], 0
        out.append(model.score(part))
        return pa.array(np.concatenate(out), pa.float64())

    return F.arrow_udf(scored, "double").asNondeterministic()(text.cast("string"))
