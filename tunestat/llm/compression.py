"""Language-model scores by prediction by partial matching (PPM) over bytes.

A trie of byte contexts is counted over all training texts. A symbol is
predicted from the longest context that has been seen; if it never followed
that context, the model pays for an escape and goes on to the next shorter
context, where the symbols it has just ruled out no longer count.

What a symbol costs depends only on its gram: the symbol and the bytes before
it. If the trie is too large to be sent to every task, the tasks get the costs
of frequent grams, and the other grams are looked up by joins.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import ensure_checkpoint_dir

#: Stands before and after every text; no UTF-8 text holds this byte.
EDGE = b"\xff"
CHUNK = 1 << 20
END_WORD = b""


def text_codes(texts: list[bytes], order: int) -> np.ndarray:
    """Every byte of every text, and its end, as a number that also holds the ``order`` bytes before it."""
    buffer = np.frombuffer(b"".join(EDGE * order + t + EDGE for t in texts), np.uint8)
    codes = np.zeros(max(0, len(buffer) - order), np.uint64)
    for place in range(order + 1):
        codes = codes << np.uint64(8) | buffer[place:place + len(codes)]
    inside = np.ones(len(codes), bool)
    if order:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1 + order
        borders = np.cumsum(sizes)[:-1]
        for back in range(1, order + 1):
            inside[borders - back] = False
    return codes[inside]


def grouped(texts: list[bytes], least: int = CHUNK):
    """Lists of texts of about ``least`` bytes together."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= least:
            yield part
            part, size = [], 0
    if part:
        yield part


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions in sorted keys, -1 where absent."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class Slots:
    """Finds keys in a sorted array: by a table of hashed slots, where frequent keys win, else by bisection."""

    def __init__(self, keys: np.ndarray, times: np.ndarray):
        self.keys, self.shift = keys, np.uint64(64 - (2 * len(keys)).bit_length())
        order = np.argsort(times, kind="stable")
        self.rows = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.rows[self._slot(keys[order])] = order

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Positions of the wanted keys, -1 where absent."""
        at = self.rows[self._slot(wanted)]
        other = np.flatnonzero(self.keys[at] != wanted)
        at[other] = _find(self.keys, wanted[other])
        return at


class ContextTrie:
    """Counts of symbols after contexts of each length, from those of the longest."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int):
        self.order, self.levels = order, []
        below = None
        for length in range(order + 1):
            mask = np.uint64((1 << 8 * (length + 1)) - 1)
            grams, member = np.unique(codes & mask, return_inverse=True)
            times = np.bincount(member, weights=counts, minlength=len(grams))
            contexts, owner = np.unique(grams >> np.uint64(8), return_inverse=True)
            level = {"grams": grams, "slots": Slots(grams, times), "times": times, "owner": owner.astype(np.int32),
                     "contexts": contexts, "total": np.bincount(owner, weights=times),
                     "kinds": np.bincount(owner).astype(np.float64), "ruled_out": np.zeros(len(contexts))}
            if below is not None and len(grams):
                shorter = below["times"][_find(below["grams"], grams & (mask >> np.uint64(8)))]
                level["ruled_out"] = np.bincount(owner, weights=shorter)
            self.levels.append(level)
            below = level

    def log10(self, codes: np.ndarray, less: np.ndarray | None = None, fewer: np.ndarray | None = None) -> np.ndarray:
        """The log10 probability of each symbol after its context.

        If longer contexts have been tried before, ``fewer`` symbols that
        occurred ``less`` times are already ruled out.
        """
        out, todo = np.zeros(len(codes)), np.arange(len(codes))
        less = np.zeros(len(codes)) if less is None else less
        fewer = np.zeros(len(codes)) if fewer is None else fewer
        for length in range(self.order if len(self.levels[0]["grams"]) else -1, -1, -1):
            level, grams = self.levels[length], codes[todo] & np.uint64((1 << 8 * (length + 1)) - 1)
            gram = level["slots"].find(grams)
            context = level["owner"][gram]
            lost = np.flatnonzero(gram < 0)
            context[lost] = _find(level["contexts"], grams[lost] >> np.uint64(8))
            kinds = level["kinds"][context] - fewer
            whole = level["total"][context] - less + kinds
            hit = gram >= 0
            out[todo[hit]] += np.log10(level["times"][gram[hit]] / whole[hit])
            escaped = ~hit & (context >= 0) & (kinds > 0)
            out[todo[escaped]] += np.log10(kinds[escaped] / whole[escaped])
            seen = context[lost] >= 0
            less = np.where(seen, level["ruled_out"][context[lost]], 0)
            fewer = np.where(seen, level["kinds"][context[lost]], 0)
            todo = todo[lost]
        out[todo] -= np.log10(np.maximum(256 - fewer, 1))
        return out


class FrequentGrams:
    """The log10 probabilities of some grams; NaN for all others."""

    def __init__(self, codes: np.ndarray, times: np.ndarray, costs: np.ndarray):
        order = np.argsort(codes)
        self.costs = costs[order]
        self.slots = Slots(codes[order], times[order]) if len(codes) else None

    def log10(self, codes: np.ndarray) -> np.ndarray:
        if self.slots is None:
            return np.full(len(codes), np.nan)
        at = self.slots.find(codes)
        return np.where(at < 0, np.nan, self.costs[at])


def text_scores(model: ContextTrie | FrequentGrams, texts: list[bytes], order: int) -> tuple[np.ndarray, pa.Array]:
    """The log10 probability of each whole text and its end, and a list of its grams that are not in it yet."""
    found, sizes, missing = [np.zeros(0)], [np.zeros(1, np.int32)], [np.zeros(0, np.uint64)]
    for part in grouped(texts):
        codes = text_codes(part, order)
        costs = np.concatenate([model.log10(codes[i:i + CHUNK]) for i in range(0, len(codes), CHUNK)])
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        starts, unknown = np.append(0, ends[:-1]), np.isnan(costs)
        found.append(np.add.reduceat(np.where(unknown, 0, costs), starts))
        sizes.append(np.add.reduceat(unknown, starts, dtype=np.int32))
        missing.append(codes[unknown])
    borders = np.cumsum(np.concatenate(sizes), dtype=np.int32)
    return np.concatenate(found), pa.ListArray.from_arrays(borders, np.concatenate(missing).view(np.int64))


def _bytes(text) -> bytes:
    return (text.as_py() or "").encode().lower()


def _last(codes: Column, size: int) -> Column:
    return codes.bitwiseAND(F.lit((1 << 8 * size) - 1))


def gram_counts(texts: DataFrame, order: int = 5) -> DataFrame:
    """``gram, times`` over the first column of all rows: each symbol with the ``order`` bytes before it."""
    def counted(batches):
        for batch in batches:
            for part in grouped([_bytes(t) for t in batch.column(0)], 4 * CHUNK):
                codes, times = np.unique(text_codes(part, order), return_counts=True)
                yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(times)], names=["gram", "times"])

    return texts.mapInArrow(counted, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))


def learn_trie(grams: DataFrame, order: int = 5, max_grams: int = 4_000_000) -> tuple[ContextTrie, list[DataFrame]]:
    """The trie of all contexts, as far as it can be sent to every task, and tables of the longer contexts.

    The trie has at most ``max_grams`` distinct contexts with their symbols.
    Lengths that do not fit get a table each (see :func:`context_table`),
    longest first; there are none if the trie is whole.
    """
    longer = []
    while order and grams.count() > max_grams:
        longer.append(context_table(grams, order))
        grams = grams.groupBy(_last(F.col("gram"), order).alias("gram")).agg(F.sum("times").alias("times")).checkpoint()
        order -= 1
    table = grams.toArrow()
    trie = ContextTrie(table["gram"].to_numpy().view(np.uint64), table["times"].to_numpy().astype(np.float64), order)
    return trie, longer


def context_table(grams: DataFrame, length: int) -> DataFrame:
    """What followed each context of ``length`` bytes, and how often that followed the context without its first byte.

    At most 256 rows share a context or a shorter gram, so no task gathers more for one.
    """
    shorter = F.sum("times").over(Window.partitionBy(_last(F.col("gram"), length)))
    symbol = F.struct(_last(F.col("gram"), 1), "times")
    return (grams.withColumn("shorter", shorter).groupBy(F.shiftrightunsigned("gram", 8).alias("context"))
            .agg(F.sum("times").alias("total"), F.count(F.lit(1)).alias("kinds"), F.sum("shorter").alias("ruled_out"),
                 F.map_from_entries(F.collect_list(symbol)).alias("followers")))


def frequent_grams(grams: DataFrame, max_grams: int) -> FrequentGrams:
    """The costs of the most frequent grams: all that occur so often that at most ``max_grams`` do."""
    sizes = grams.groupBy("times").count().toArrow().sort_by([("times", "descending")])
    fitting = int((np.cumsum(sizes["count"].to_numpy()) <= max_grams).sum())
    least = sizes["times"][fitting - 1].as_py() if fitting else None
    context = Window.partitionBy(F.shiftrightunsigned("gram", 8))
    cost = F.log10("times") - F.log10(F.sum("times").over(context) + F.count(F.lit(1)).over(context))
    table = grams.withColumn("cost", cost).where(F.col("times") >= least if fitting else F.lit(False)).toArrow()
    return FrequentGrams(table["gram"].to_numpy().view(np.uint64), table["times"].to_numpy(), table["cost"].to_numpy())


def gram_costs(grams: DataFrame, longer: list[DataFrame], trie, order: int) -> DataFrame:
    """``gram, cost`` of distinct grams: through the tables of longer contexts, then through the broadcast trie."""
    zero = F.lit(0.0)
    state = grams.select("gram", zero.alias("cost"), zero.alias("less"), zero.alias("fewer"), F.lit(False).alias("hit"))
    for length, contexts in zip(range(order, 0, -1), longer):
        times = F.try_element_at("followers", _last(F.col("gram"), 1))
        kinds = F.col("kinds") - F.col("fewer")
        whole = F.log10(F.col("total") - F.col("less") + kinds)
        cost = (F.when(F.col("hit"), zero).when(times.isNotNull(), F.log10(times) - whole)
                .when(kinds > 0, F.log10(kinds) - whole).otherwise(zero))
        state = (state.withColumn("context", _last(F.shiftrightunsigned("gram", 8), length))
                 .join(contexts, "context", "left")
                 .select("gram", (F.col("cost") + cost).alias("cost"),
                         F.coalesce(F.col("ruled_out").cast("double"), zero).alias("less"),
                         F.coalesce(F.col("kinds").cast("double"), zero).alias("fewer"),
                         (F.col("hit") | times.isNotNull()).alias("hit")))

    def finished(batches):
        for batch in batches:
            codes, costs, less, fewer, hit = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            todo, costs = ~hit, costs.copy()
            costs[todo] += trie.value.log10(codes.view(np.uint64)[todo], less[todo], fewer[todo])
            yield pa.record_batch([batch.column(0), pa.array(costs)], names=["gram", "cost"])

    return state.mapInArrow(finished, "gram long, cost double")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, times`` over the first column of all rows; every text also counts one end, an empty word."""

    def counted(batches):
        for batch in batches:
            found = Counter({END_WORD: len(batch)} if len(batch) else {})
            for text in batch.column(0):
                found.update(_bytes(text).split())
            yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                  names=["word", "times"])

    return texts.mapInArrow(counted, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 5, max_grams: int = 4_000_000, frequent_words: int = 200_000) -> DataFrame:
    """Log10 probabilities of whole texts under PPM and, as a baseline, under single words.

    The models learn from all rows where ``training`` is true. A-Z are
    lower-cased; null texts are empty. Returns id, n_tokens (words and one
    end), n_known (those that occur in training), train_tokens, base_score
    (words drawn independently, half a count added to each) and score, one row
    for each row of ``docs``. Without training rows every byte is equally
    likely. The ``frequent_words`` most frequent words are looked up in the
    tasks, all others by a join; so are grams if there are more than
    ``max_grams``. Both limits leave the scores as they are.
    """
    ensure_checkpoint_dir(spark)
    texts = docs.where(training).select(F.col(text_col).cast("string").alias("text"))
    grams = gram_counts(texts, order).checkpoint()
    learnt, longer = learn_trie(grams, order, max_grams)
    trie = spark.sparkContext.broadcast(learnt)
    model = spark.sparkContext.broadcast(frequent_grams(grams, max_grams)) if longer else trie
    words = word_counts(texts).checkpoint()
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.orderBy(F.desc("times"), "word").limit(frequent_words).toArrow()
    logs = np.log10(frequent["times"].to_numpy() + 0.5).tolist()
    known = spark.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), logs)))
    share = np.log10(total + 0.5 * (distinct + 1))

    def scored(batches):
        for batch in batches:
            whole = [_bytes(t) for t in batch.column(2)]
            sizes, found, base, places, rare = [], [], [], [], []
            for place, text in zip(batch.column(0).to_pylist(), whole):
                tokens = [*text.split(), END_WORD]
                values = list(map(known.value.get, tokens))
                missing = values.count(None)
                if missing:
                    rare += [word for word, value in zip(tokens, values) if value is None]
                    places += [place] * missing
                sizes.append(len(tokens))
                found.append(len(tokens) - missing)
                base.append(sum(filter(None, values)) - len(tokens) * share)
            scores, missing = text_scores(model.value, whole, order)
            yield table(batch.column(0), batch.column(1), sizes, found, base, scores, missing, None)
            yield table(places, None, None, None, None, None, None, rare)

    def table(*columns):
        size = len(columns[0])
        return pa.record_batch([pa.nulls(size, k) if c is None else c if isinstance(c, pa.Array) else pa.array(c, k)
                                for c, k in zip(columns, kinds)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
             pa.list_(pa.int64()), pa.binary()]
    names = ["place", "id", "n_tokens", "found", "base", "score", "missing", "word"]
    parts = (docs.select(F.monotonically_increasing_id().alias("place"), F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("string").alias("text"))
             .mapInArrow(scored, "place long, id long, n_tokens long, found long, base double, score double, "
                                 "missing array<long>, word binary").checkpoint())
    rare = (parts.where("word is not null").select("place", "word").join(words, "word", "left")
            .groupBy("place").agg(F.count("times").alias("more"),
                                  F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("rest")))
    whole = parts.where("word is null")
    if longer:
        open_grams = parts.select("place", F.explode("missing").alias("gram"))
        costs = gram_costs(open_grams.select("gram").distinct(), longer, trie, order)
        late = open_grams.join(costs, "gram").groupBy("place").agg(F.sum("cost").alias("late"))
        whole = whole.join(late, "place", "left").withColumn("score", F.col("score") + F.coalesce("late", F.lit(0.0)))
    return (whole.join(rare, "place", "left")
            .select("id", "n_tokens", (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score"))
