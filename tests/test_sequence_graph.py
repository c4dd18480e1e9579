"""Ordered scans across range partitions, PageRank and connected components against brute force."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tunestat.operators import cleaning, graph, sequence
from tunestat.operators.components import connected_components
from tunestat.sources.tables import read_table


def _brute_sessions(pdf, gap=pd.Timedelta(minutes=30)):
    pdf = pdf.sort_values(["user_id", "listen_time", "track_id"], kind="mergesort")
    new = (pdf.user_id != pdf.user_id.shift()) | (pdf.listen_time - pdf.listen_time.shift() > gap)
    pdf = pdf.assign(sid=new.cumsum())
    out = pdf.groupby("sid").agg(user_id=("user_id", "first"), session_start=("listen_time", "min"),
                                 session_end=("listen_time", "max"), plays=("track_id", "size"),
                                 distinct_tracks=("track_id", "nunique"))
    return sorted(map(tuple, out[["user_id", "session_start", "session_end", "plays", "distinct_tracks"]]
                      .itertuples(index=False)))


def _spark_sessions(spark, plays, n):
    scanned = sequence.ordered_scan(spark, plays, num_partitions=n)
    got = scanned.groupBy("user_id", "session_start_us").agg(
        F.min("listen_time"), F.max("listen_time"), F.count(F.lit(1)), F.countDistinct("track_id"))
    return sorted((r[0], pd.Timestamp(r[2]), pd.Timestamp(r[3]), r[4], r[5]) for r in got.collect())


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_sessions_match_brute_force_for_any_partitioning(spark, data_dir, partitions):
    plays = cleaning.clean_streams(read_table(spark, os.path.join(data_dir, "odd"), "streams"))
    pdf = plays.select("user_id", "track_id", "listen_time").toPandas()
    assert _spark_sessions(spark, plays, partitions) == _brute_sessions(pdf)


def test_hot_listener_split_over_partitions(spark):
    # Made-up plays: one account holds almost every row, with gaps of exactly
    # 30 minutes (same session), 30 minutes and 1 second (new session) and ties.
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        step = dt.timedelta(minutes=30) if i % 50 else dt.timedelta(minutes=30, seconds=1)
        base = base + (step if i % 3 else dt.timedelta(0))
        rows.append((7, f"t{i % 11}", base))
    rows += [(8, "t1", dt.datetime(2024, 3, 1)), (6, "t2", dt.datetime(2024, 3, 5))]
    plays = spark.createDataFrame(rows, "user_id bigint, track_id string, listen_time timestamp_ntz")
    pdf = pd.DataFrame(rows, columns=["user_id", "track_id", "listen_time"])
    assert _spark_sessions(spark, plays, 16) == _brute_sessions(pdf)


def test_transitions_match_brute_force(spark, data_dir):
    plays = cleaning.clean_streams(read_table(spark, os.path.join(data_dir, "odd"), "streams"))
    pdf = plays.select("user_id", "track_id", "listen_time").toPandas()
    pdf = pdf.sort_values(["user_id", "listen_time", "track_id"], kind="mergesort")
    prev = pdf.groupby("user_id").track_id.shift()
    pairs = pdf.assign(src=prev).dropna(subset=["src"])
    pairs = pairs[pairs.src != pairs.track_id]
    want = pairs.groupby(["src", "track_id"]).size().to_dict()
    got = {(r["src"], r["dst"]): r["weight"] for r in sequence.track_transitions(spark, plays).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    # Made-up weighted graph with a dangling node (d) and an isolated node (e).
    edges = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "a", 2), ("a", "d", 1)]
    nodes = ["a", "b", "c", "d", "e"]
    got = {r["node"]: r["score"] for r in graph.pagerank(
        spark, spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight bigint")).collect()}
    ix = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((5, 5))
    for s, d, w in edges:
        m[ix[d], ix[s]] += w
    out = m.sum(0)
    r = np.full(5, 0.2)
    for _ in range(1000):
        r = 0.15 / 5 + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + r[out == 0].sum() / 5)
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[ix[n]]) <= 1e-3 * r[ix[n]]


def test_pagerank_stops_once_every_score_is_close(spark):
    # Made-up graph: 400 nodes with up to twelve links each, most of them to low numbers.
    n, rng = 400, np.random.default_rng(1)
    edges = sorted({(s, int(d)) for s in range(n) for d in rng.random(12) ** 2 * n if int(d) != s})
    m = np.zeros((n, n))
    for s, d in edges:
        m[d, s] = 1
    r = np.full(n, 1 / n)
    for _ in range(300):
        r = 0.15 / n + 0.85 * (m @ (r / m.sum(0)))
    name = "{:022d}".format
    got = dict(graph.pagerank(
        spark, spark.createDataFrame([(name(i),) for i in range(n)], "node string"),
        spark.createDataFrame([(name(s), name(d), 1) for s, d in edges], "src string, dst string, weight bigint"),
        max_iter=13).collect())
    assert len(got) == n and all(abs(got[name(i)] - r[i]) <= 1e-4 * r[i] for i in range(n))


def test_components_label_with_smallest_member(spark):
    # Made-up graph: a chain b-c-a, a pair x-y and a self loop on z, which has no other node to join.
    edges = spark.createDataFrame([("b", "c"), ("c", "a"), ("y", "x"), ("z", "z")], "a string, b string")
    got = dict(connected_components(spark, edges).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


@pytest.mark.parametrize("order", ["rising", "hostile"])
def test_long_chains_get_one_label(spark, order):
    # Made-up path of 1,000 nodes; the hostile order is 0, 999, 998, ..., 1.
    path = list(range(1000)) if order == "rising" else [0, *range(999, 0, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "a bigint, b bigint")
    got = connected_components(spark, edges).collect()
    assert len(got) == 1000 and {r["component"] for r in got} == {0}


def test_components_of_no_edges(spark):
    assert connected_components(spark, spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_colisten_components_match_union_find(spark):
    # Made-up plays: user 1 links A and B on day 1; user 2 links B and C on day 2;
    # user 3 plays D and E on different days, so they stay apart.
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    plays = spark.createDataFrame(
        [(1, "B", d1), (1, "A", d1), (2, "C", d2), (2, "B", d2), (2, "C", d2), (3, "D", d1), (3, "E", d2),
         (4, None, d1)], "user_id bigint, artists string, date date")
    got = dict(graph.artist_components(spark, plays).collect())
    assert got == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "E"}
