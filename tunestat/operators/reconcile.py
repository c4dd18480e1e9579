"""Reconciling a warehouse KPI target with freshly computed KPIs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REL_TOL = 1e-9


def _same(a: Column, b: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        close = F.abs(a - b) <= F.lit(REL_TOL) * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))
    return a.eqNullSafe(b)


def reconcile(target: DataFrame, computed: DataFrame, keys: list[str]) -> DataFrame:
    """Classify each key of the dates both tables hold.

    status: missing_in_target (no target row), extra_in_target (no computed
    row), same (one target row equal to the computed one: doubles within 1e-9
    relative, text exact, two nulls equal) or differs.
    """
    values = [f for f in computed.schema.fields if f.name not in keys]
    common = target.select("date").distinct().join(computed.select("date").distinct(), "date")
    tgt = target.join(common, "date", "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("target_rows"),
        *[F.first(f.name, ignorenulls=False).alias(f"t_{f.name}") for f in values])
    cmp = computed.join(common, "date", "left_semi").select(
        *keys, F.lit(True).alias("computed"), *[F.col(f.name).alias(f"c_{f.name}") for f in values])
    joined = tgt.join(cmp, keys, "full")
    equal = reduce(lambda x, y: x & y, [_same(F.col(f"t_{f.name}"), F.col(f"c_{f.name}"), f.dataType) for f in values])
    rows = F.coalesce(F.col("target_rows"), F.lit(0).cast("bigint"))
    status = (F.when(rows == 0, "missing_in_target")
              .when(F.col("computed").isNull(), "extra_in_target")
              .when((rows == 1) & equal, "same")
              .otherwise("differs"))
    return joined.select(*keys, rows.alias("target_rows"), status.alias("status"))


def _reconcile_sql():
    from .kpis import DAILY_KPIS_SQL, HOURLY_KPIS_SQL

    def build(target, computed, keys, values, null_equal):
        on = " AND ".join(f"t.{k} = c.{k}" for k in keys)
        eq = []
        for v, kind in values:
            if kind == "double":
                eq.append(f"abs(t.{v} - c.{v}) <= 1e-9 * greatest(abs(t.{v}), abs(c.{v}))")
            else:
                eq.append(f"t.{v} IS NOT DISTINCT FROM c.{v}" if null_equal else f"t.{v} = c.{v}")
        keylist = ", ".join(keys)
        return f"""
WITH k AS ({computed}),
d AS (SELECT DISTINCT date FROM {target} INTERSECT SELECT DISTINCT date FROM k),
t AS (SELECT {keylist}, count(*) AS target_rows, {', '.join(f'any_value({v}) AS {v}' for v, _ in values)}
      FROM {target} WHERE date IN (SELECT date FROM d) GROUP BY {keylist}),
c AS (SELECT * FROM k WHERE date IN (SELECT date FROM d))
SELECT {', '.join(f'coalesce(t.{k}, c.{k}) AS {k}' for k in keys)}, coalesce(t.target_rows, 0) AS target_rows,
       CASE WHEN t.target_rows IS NULL THEN 'missing_in_target'
            WHEN c.date IS NULL THEN 'extra_in_target'
            WHEN t.target_rows = 1 AND {' AND '.join(eq)} THEN 'same'
            ELSE 'differs' END AS status
FROM t FULL OUTER JOIN c ON {on}"""

    daily = build("wh_daily_kpis", DAILY_KPIS_SQL, ["date", "track_genre"],
                  [("listen_count", "double"), ("avg_track_duration", "double"), ("popularity_index", "double"),
                   ("most_popular_track", "text")], False)
    hourly = build("wh_hourly_kpis", HOURLY_KPIS_SQL, ["date", "hour"],
                   [("unique_listeners", "double"), ("track_diversity_index", "double"),
                    ("top_artists_per_hour", "text")], True)
    return daily, hourly


# Reference SQL (DuckDB): reconciliation of the daily and the hourly target with computed KPIs.
KPI_RECONCILIATION_DAILY_SQL, KPI_RECONCILIATION_HOURLY_SQL = _reconcile_sql()
