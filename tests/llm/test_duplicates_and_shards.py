"""SimHash groups, nearest neighbours and Hilbert shards against brute force on small made-up rows."""

import itertools
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tunestat.llm import neighbours, sharding, simhash

DOCS = "doc_id bigint, text string, id string, fingerprint string, component string"


def naive_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join("\n" if c in " \t\n\v\f\r" else c for c in low).split("\n") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_components(prints, radius):
    label = {i: i for i in prints}
    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_groups_match_brute_force(spark):
    # Made-up texts: copies, near copies with one word changed, empty, null, wordless and very long ones.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Éclair", "ÀB", "x y"]
    texts = [None, "", " \t\n", "One", "one", "one two", "a b c d"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([40, 400, 3000]))
        texts += [" ".join(base), "\n".join(base).upper()]
        for _ in range(4):
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    rows = [(3 * i + 1, t, "extra", "extra", "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9], (None, texts[8], "", "", "")], DOCS)
    got = simhash.near_duplicate_groups(docs, max_shard=10).collect()
    prints = {r[0]: naive_fingerprint(r[1]) for r in rows}
    want = naive_components(prints, 4)
    assert len(got) == len(rows) + 2
    assert {r["id"]: r["fingerprint"] % 2**64 for r in got if r["id"]} == prints
    assert {r["id"]: r["component_id"] for r in got if r["id"]} == want
    assert [r["component_id"] for r in got if r["id"] is None] == [want[rows[8][0]]]
    assert len(set(want.values())) < len(set(prints.values()))


def test_tree_links_connect_the_same_components_as_all_pairs():
    rng = random.Random(1)
    for radius in (0, 1, 4):
        center = rng.getrandbits(64)
        prints = list({center ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 7))) for _ in range(150)})
        label = naive_components(dict(enumerate(prints)), radius)
        links = simhash.tree_links(prints, radius)
        assert len(links) == len(prints) - len(set(label.values()))
        assert all(label[a] == label[b] for a, b in links)


def test_no_documents(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_neighbours_match_brute_force(spark):
    # Made-up vectors: repeated ones, ties, and vectors that take no part.
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 12)).astype("f4").tolist()
    vectors[20:60] = [vectors[10]] * 40
    vectors[100], vectors[101], vectors[102], vectors[103] = None, [0.0] * 12, [float("nan")] + [1.0] * 11, [None] * 12
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 10 == 0, k=7, query_block=8, block_rows=50, lanes=3)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["id"]))
    sound = {i: np.array(v, float) for i, v in enumerate(vectors) if i not in (100, 101, 102, 103)}
    for query in range(0, 300, 10):
        if query == 100:
            assert query not in found
            continue
        want = sorted((float(np.linalg.norm(sound[query] - v)), i) for i, v in sound.items() if i != query)[:7]
        assert [i for _, i in found[query]] == [i for _, i in want]
        assert np.allclose([d for d, _ in found[query]], [d for d, _ in want], rtol=1e-12)


def test_neighbours_of_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0, 3.0])], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, F.lit(True), k=5).collect()
    assert {(r["query_id"], r["rank"], r["id"], r["score"]) for r in got} == {(0, 1, 1, 1.0), (1, 1, 0, 1.0)}
    assert neighbours.nearest_neighbours(rows.where("false"), F.lit(True)).count() == 0


def test_hilbert_curve_visits_neighbouring_cells(spark):
    cells = [(a, b, c) for a, b, c in itertools.product(range(8), repeat=3)]
    rows = spark.createDataFrame(cells, "a int, b int, c int")
    path = [r[:3] for r in rows.withColumn("at", sharding.hilbert_index([F.col(c) for c in "abc"], 3)).orderBy("at").collect()]
    assert set(path) == set(cells)
    assert all(sum(abs(x - y) for x, y in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


@pytest.mark.parametrize("n", [0, 3, 501])
def test_shards_are_even_runs(spark, n):
    # Two thirds of the rows are one repeated row with null dimensions.
    data = [(i if i % 3 == 0 else 1, None if i % 3 else f"s{i % 7}", i * i if i % 3 == 0 else None, "x") for i in range(n)]
    rows = spark.createDataFrame(data, "doc_id bigint, source string, size bigint, shard string")
    rows = sharding.with_named_cells(spark, rows, ["source"])
    cells = [F.col("source_cell"), sharding.sized_cell(F.col("size"), 8)]
    got = sharding.hilbert_shards(spark, rows, cells, ["doc_id"], 10).collect()
    assert sorted(r["row"]["doc_id"] for r in got) == sorted(d[0] for d in data)
    slots = {k: sorted(r["slot"] for r in got if r["shard"] == k) for k in range(10)}
    assert all(s == list(range(len(s))) and len(s) in (n // 10, math.ceil(n / 10)) for s in slots.values())


def test_smallest_and_largest_names_rule_out_most_shards(spark):
    # Made-up names; one stands in a third of the rows, some are null, and "name" and "rank" are columns too.
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "s07").when(F.col("id") % 50 == 1, None).otherwise(
        F.format_string("s%02d", F.xxhash64("id") % 20 + 20)).alias("name"), (F.col("id") * 37 % 1000).alias("rank"))
    placed = sharding.with_named_cells(spark, rows, ["name"])
    cells = {r["name"]: r["name_cell"] for r in placed.select("name", "name_cell").distinct().collect()}
    ordered = [cells[n] for n in sorted(cells, key=lambda n: n or "")]
    assert ordered == sorted(set(ordered)) and ordered[0] == 0 and max(ordered) < 256
    got = sharding.hilbert_shards(spark, placed, [F.col("name_cell"), sharding.sized_cell(F.col("rank"), 8)], ["id"], 20)
    ranges = got.groupBy("shard").agg(F.min("row.name").alias("low"), F.max("row.name").alias("high"),
                                      F.collect_set("row.name").alias("names")).collect()
    for name in filter(None, cells):
        read = sum(r["low"] <= name <= r["high"] for r in ranges if r["low"])
        assert read <= sum(name in r["names"] for r in ranges) + 4, name


def test_written_shards_keep_all_rows(spark, scratch):
    rows = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"))
    cells = [sharding.sized_cell(F.length("source"), 8), sharding.sized_cell(F.col("doc_id"), 8)]
    sharding.write_shards(sharding.hilbert_shards(spark, rows, cells, ["doc_id"], 4), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 100 and back.select("_shard").distinct().count() == 4


def test_dropping_near_duplicates_with_null_and_repeated_ids(spark):
    cats, rain, trains = ("cats sleep on warm roofs all day", "rain fell over the northern hills again",
                          "late trains wait outside the old station")
    rows = [(None, cats), (None, rain), (None, rain), (7, trains), (7, trains), (7, "seven small boats left the harbour early")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted(set(rows), key=str)
