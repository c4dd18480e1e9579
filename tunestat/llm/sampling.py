"""Training rows for classifiers: a stable held-out fold and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def fold(key: Column, folds: int = 5) -> Column:
    """The fold of a row, 0 to ``folds - 1``: CRC-32 of its key as text; a null key falls in fold 0."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)).cast("int"), F.lit(0))


def bounded_sample(rows: DataFrame, key: Column, about: int) -> DataFrame:
    """All rows, or about ``about`` of them if there are more, chosen by a hash of the key."""
    share = min(1.0, about / max(1, rows.count()))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(key), F.lit(STEPS)) < int(share * STEPS))
