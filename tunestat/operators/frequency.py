"""Most frequent values and top-k by count, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .enrich import row_weight


def value_counts(df: DataFrame, keys: list[str], value: str, count_name: str = "n",
                 keep_nulls: bool = False) -> DataFrame:
    """Rows per (keys, value); null values are left out unless ``keep_nulls``.

    Hot values are combined map-side before the shuffle. Rows of weighted plays
    count ``w`` times.
    """
    if not keep_nulls:
        df = df.where(F.col(value).isNotNull())
    return df.groupBy(*keys, value).agg(F.sum(row_weight(df)).alias(count_name))


def most_frequent_of_counts(counts: DataFrame, keys: list[str], value: str, count_col: str = "n",
                            out: str | None = None) -> DataFrame:
    """Per group, the value with the highest count; ties go to the smallest value.

    An aggregate, not a window: the minimum of (-count, value) is combined
    partially on each partition, so a group with many values is never gathered.
    Null values never win; a group whose values are all null gets null.
    """
    candidate = F.when(F.col(value).isNotNull(),
                       F.struct((-F.col(count_col)).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(*keys).agg(F.min(candidate)["v"].alias(out or value))


def most_frequent(df: DataFrame, keys: list[str], value: str, out: str | None = None) -> DataFrame:
    """The most frequent non-null ``value`` per ``keys`` group (smallest on ties).

    Every group with at least one row appears, with null if no value is non-null.
    """
    return most_frequent_of_counts(value_counts(df, keys, value, keep_nulls=True), keys, value, "n", out)


def top_k(df: DataFrame, keys: list[str], order: list, k: int, place: str = "place") -> DataFrame:
    """Keep the first ``k`` rows per group by ``order`` and number them 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each partition sends at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w)).where(F.col(place) <= k)


def top_k_by_count(df: DataFrame, keys: list[str], value: str, k: int, count_name: str = "plays",
                   place: str = "place") -> DataFrame:
    """The k most frequent values per group, by count descending then value ascending."""
    counts = value_counts(df, keys, value, count_name)
    return top_k(counts, keys, [F.col(count_name).desc(), F.col(value).asc()], k, place)
