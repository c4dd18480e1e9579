"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram is the product of its
letters' vectors, each rotated by its place in the trigram; a text is the sum
of its trigrams, and a language the sum of its texts at unit length. A text
gets the language whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import bounded_sample

UNDETERMINED = "und"
CLASSES = 64  # 0: no letter, 1 to 26: a to z, the rest: all other letters by code point


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """The letter class of every code point; capitals have the class of their small letter."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            small = ord(char.lower()[0])
            table[code] = small - 96 if 97 <= small <= 122 else 27 + small % (CLASSES - 27)
    return table


@lru_cache(maxsize=4)
def letter_vectors(size: int, seed: int) -> list[np.ndarray]:
    """The letter vectors as they stand in the first, second and third place of a trigram."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (CLASSES, size))
    return [np.ascontiguousarray(np.roll(letters, 2 - place, axis=1)) for place in range(3)]


def text_vector(text: str | None, size: int, seed: int) -> np.ndarray | None:
    """The unit vector of a whole text; None if it has no letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = np.zeros(len(codes) + 2, np.int32)
    kinds[1:-1] = letter_classes()[codes]
    grams = (kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:]
    grams, counts = np.unique(grams[kinds[1:-1] > 0], return_counts=True)
    if not len(grams):
        return None
    first, second, third = letter_vectors(size, seed)
    bound = first[grams // CLASSES**2]
    bound *= second[grams // CLASSES % CLASSES]
    bound *= third[grams % CLASSES]
    total = counts.astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-12)


class Profiles:
    """One unit vector for each language, sorted by its name."""

    def __init__(self, names: list[str], vectors: np.ndarray, seed: int):
        self.names, self.vectors, self.seed = names, vectors, seed

    def language(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its cosine, at least 0; ties go to the first name."""
        own = text_vector(text, self.vectors.shape[1], self.seed) if self.names else None
        if own is None:
            return UNDETERMINED, 0.0
        cosines = self.vectors @ own
        best = int(np.argmax(cosines))
        return self.names[best], min(1.0, max(0.0, float(cosines[best])))


def learn_profiles(rows: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 20_000,
                   size: int = 256, seed: int = 7) -> Profiles:
    """Learn a profile for each value of ``lang_col`` from about ``max_rows`` of the rows.

    Rows with a null language or no letters teach nothing; without any other
    row every text is undetermined. Only sums come to the driver: one vector
    for each language.
    """
    labelled = rows.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull())
    sample = bounded_sample(labelled, F.coalesce("text", F.lit("")), max_rows)

    def summed(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = text_vector(text.as_py(), size, seed)
                if own is not None:
                    sums[lang] = sums.get(lang, 0) + own
        yield pa.record_batch([pa.array(list(sums), pa.string()),
                               pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                              names=["lang", "vector"])

    parts = sample.mapInArrow(summed, "lang string, vector array<double>")
    totals = (parts.select("lang", F.posexplode("vector").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
              .select("lang", "vector.value").orderBy("lang").collect())
    vectors = np.array([r["value"] for r in totals], np.float32).reshape(-1, size)
    return Profiles([r["lang"] for r in totals], vectors / np.linalg.norm(vectors, axis=1, keepdims=True), seed)


def detected_language(text: Column, profiles: Profiles) -> Column:
    """``struct<lang: string, score: double>`` of each whole text.

    lang is one of the learned languages, or ``und`` with score 0 for a null
    text or one without letters; score is the cosine, from 0 to 1.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def detect(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang", "score"), profiles.language(t.as_py()))) for t in texts], kind)

    return F.arrow_udf(detect, "lang string, score double").asNondeterministic()(text.cast("string"))
