"""Missing values: nulls, NaN and the text tokens that stand for a missing value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that mean "missing" in the raw CSV zone (the usual CSV reader
# defaults). Matching is exact: a token with surrounding spaces is ordinary text.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def is_token(col: Column, tokens=MISSING_TOKENS) -> Column:
    """True where a non-null text value equals a missing-value token exactly."""
    return F.coalesce(col.isin(*tokens), F.lit(False))


def is_missing(col: Column, data_type: T.DataType, tokens=MISSING_TOKENS) -> Column:
    """True where a value is missing: null, NaN for floating types, or a token for text."""
    if isinstance(data_type, T.StringType):
        return col.isNull() | is_token(col, tokens)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(col: Column, data_type: T.DataType = T.StringType(), tokens=MISSING_TOKENS) -> Column:
    """The negation of :func:`is_missing`."""
    return ~is_missing(col, data_type, tokens)


def any_missing(df: DataFrame, columns=None, tokens=MISSING_TOKENS) -> Column:
    """True where any of ``columns`` (default: all) of a row is missing."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    if not fields:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [is_missing(df[f.name], f.dataType, tokens) for f in fields])


def drop_incomplete(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Keep rows with no missing value in any column, even columns no KPI reads."""
    return df.where(~any_missing(df, tokens=tokens))


def null_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn text values equal to a missing-value token into nulls, leaving other columns alone."""
    cols = []
    for f in df.schema.fields:
        c = df[f.name]
        if isinstance(f.dataType, T.StringType):
            c = F.when(is_token(c, tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
