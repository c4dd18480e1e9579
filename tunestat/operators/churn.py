"""How likely a listener is to stay away next week, learned from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_DAYS, AHEAD_DAYS = 28, 7
FEATURES = ["idle_days", "recent_days", "active_days", "log_plays", "log_tenure"]


def snapshots(plays: DataFrame, dates: list[dt.date]) -> DataFrame:
    """For each date and each listener active in the 28 days up to it: what they did by then, and whether they churned.

    ``churned`` means no play on the seven dates after it. Plays are counted per
    listener and date first, so a looping account is a few rows.
    """
    days = plays.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("plays"))
    as_of = F.explode(F.array(*[F.lit(d) for d in dates])).alias("as_of")
    age = F.date_diff("as_of", "date")
    past, active = age >= 0, (age >= 0) & (age < WINDOW_DAYS)
    return (days.select("user_id", "date", "plays", as_of).where(age >= -AHEAD_DAYS).groupBy("user_id", "as_of").agg(
        F.max(F.when(past, F.col("date"))).alias("last_play_date"),
        F.min(F.when(past, age)).cast("double").alias("idle_days"),
        F.count_if(past & (age < AHEAD_DAYS)).cast("double").alias("recent_days"),
        F.count_if(active).cast("double").alias("active_days"),
        F.log1p(F.sum(F.when(active, F.col("plays")).otherwise(0))).alias("log_plays"),
        F.log1p(F.max(F.when(past, age))).alias("log_tenure"),
        (F.count_if(age < 0) == 0).alias("churned"))
        .where(F.col("active_days") > 0))


def churn_scores(spark: SparkSession, plays: DataFrame, as_of: dt.date, weeks: int = 4) -> DataFrame:
    """``user_id, last_play_date, churn_risk, churned`` of the listeners active in the 28 days up to ``as_of``.

    A logistic regression learns from the same features one to ``weeks`` weeks
    earlier, whose outcomes were known on ``as_of``, so later plays have no
    influence on a risk. If those weeks show only one outcome, the risk is its
    share for everyone, and a half without any.
    """
    earlier = [as_of - dt.timedelta(days=AHEAD_DAYS * week) for week in range(1, weeks + 1)]
    known = snapshots(plays.where(F.col("date") <= F.lit(as_of)), earlier)
    training = known.select(array_to_vector(F.array(*FEATURES)).alias("features"), F.col("churned").cast("double").alias("label"))
    share = training.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        risk = F.lit(0.5 if share is None else share)
    else:
        model = LogisticRegression(regParam=1e-4).fit(training)
        # Written out, because a fitted model keeps hold of its session and cannot always be sent to tasks.
        terms = [float(weight) * F.col(name) for weight, name in zip(model.coefficients, FEATURES)]
        risk = 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))
    return snapshots(plays, [as_of]).select("user_id", "last_play_date", risk.alias("churn_risk"), "churned")
