"""Addresses, periodic runs and turn structure: brute force and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tunestat.llm import periodic, repair, urls


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(i + 1, j)
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    # Made-up words with repeated stretches of many periods, some of them broken off or nested.
    rng = random.Random(5)

    def made(size, kinds):
        words = []
        while len(words) < size:
            unit = rng.choices(range(kinds), k=rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40, 64]))
            words += [unit[i % len(unit)] for i in range(int(len(unit) * rng.uniform(0.5, 7)))]
        return [b"%d" % w for w in words[:size]]

    for _ in range(25):
        texts = [made(rng.randint(0, 600), rng.choice([1, 2, 3, 50])) for _ in range(6)] + [[], [b"a"]]
        assert periodic.runs_of_texts(texts) == [plain_runs(t) for t in texts]


def test_runs_of_odd_texts(spark):
    long = "a b c " * 50_000 + "d"
    rows = [(1, "x x x x x x y", "extra"), (1, "x x x x x x y", "extra"), (None, " \n\t ", None), (2, None, None),
            (3, "", ""), (4, long, ""), (5, "é\u00a0é é\u00a0é\x1cb", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = sorted(((r["id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"])
                  for r in periodic.periodic_runs(docs).collect()))
    assert got == [(0, 0, [], ""), (1, 7, [(0, 6, 1)], "x y"), (1, 7, [(0, 6, 1)], "x y"), (2, 0, [], ""), (3, 0, [], ""),
                   (4, 150_001, [(0, 150_000, 3)], "a b c d"), (5, 2, [], "é\u00a0é é\u00a0é\x1cb")]
    assert periodic.periodic_runs(docs.where("false")).count() == 0


def all_repairs(symbols):
    """Cost and audit of every repair with at most two inserted turns in a row."""
    found = []

    def go(at, state, cost, audit, inserted):
        if at == len(symbols) and state in repair.FINAL:
            found.append((cost, audit))
        for role, after in repair.FOLLOWS[state].items():
            if inserted < 2 and role != "s":
                go(at, after, cost + 2, audit + "I", inserted + 1)
        if at < len(symbols):
            go(at + 1, state, cost + 3, audit + "D", 0)
            if symbols[at] != "x":
                cut = symbols[at].endswith("!")
                for role, after in repair.FOLLOWS[state].items():
                    if role != "s":
                        go(at + 1, after, cost + 2 + cut, audit + "R", 0)
                    if role == symbols[at][0]:
                        go(at + 1, after, cost + cut, audit + "K", 0)

    go(0, 0, 0, "", 0)
    return min(found)


def test_cheapest_edits_match_enumeration():
    rng = random.Random(1)
    kinds = ["x", "s", "u", "a", "-", "s!", "u!", "a!", "-!"]
    sequences = [tuple(rng.choices(kinds, k=rng.randint(0, 3))) for _ in range(200)]
    assert repair.cheapest_edits(sequences) == [all_repairs(s) for s in sequences]


def test_compression_keeps_the_sequences():
    rng = random.Random(4)
    sequences = [rng.choices("uax", weights=[5, 5, 1], k=rng.randint(0, 80)) for _ in range(50)] + [list("uuuuuuu")]
    short, rules = repair.compress(sequences)

    def full(symbol):
        return [s for half in rules[symbol] for s in full(half)] if symbol in rules else [symbol]

    assert [[s for part in own for s in full(part)] for own in short] == sequences
    assert sum(map(len, short)) + 2 * len(rules) < sum(map(len, sequences)) / 2


def test_long_conversations_share_their_rules():
    turns = ("u", "a") * 50_000 + ("u!", "x", "a")
    assert repair.cheapest_edits([turns, turns]) == [(4, "K" * 100_001 + "DK")] * 2


def test_repaired_turns_of_odd_rows(spark):
    # Made-up conversations with damaged turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello"),
            (2, None, None, None), (2, None, "user", "Why?"), (None, 3, "assistant", "So."), (3, 0, "user", " \n")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumn("cost", F.lit("x"))
    got = {r["id"]: r for r in repair.repair_conversations(turns).collect()}
    assert len(got) == 4
    told = lambda key: [tuple(t) for t in got[key]["repaired"]]
    one = got[1]
    assert (one["gaps"], one["duplicate"], one["truncated"], one["illegal"], one["cost"], one["audit"]) == (2, 1, 1, 1, 4, "KKDK")
    assert told(1) == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello")]
    assert (got[2]["blank"], got[2]["audit"], told(2)) == (1, "DKI", [("user", "Why?"), ("assistant", "")])
    assert (got[None]["audit"], told(None)) == ("IK", [("user", ""), ("assistant", "So.")])
    assert (got[3]["audit"], got[3]["cost"], told(3)) == ("D", 3, [])
    assert repair.repair_conversations(turns.where("false")).count() == 0


@pytest.fixture(scope="module")
def model(spark):
    # Made-up addresses.
    rows = [(f"http://{w}-casino.example/{i}", 1) for i, w in enumerate(["big", "win", "my"])]
    rows += [(f"http://{w}.example/{i}", 0) for i, w in enumerate(["garden", "library", "news", "soup"])] + [("http://a", None)]
    return urls.learn_addresses(spark.createDataFrame(rows, "url string, unwanted int"))


def test_addresses_by_rule_and_model(spark, model):
    rules = [urls.Rule("net", "/", True), urls.Rule("ok.net", "/en/", False)]
    cases = {"http://A.OK.net/en/1?q": ("a.ok.net", "/en/1", "ok.net/en/", False), "http://ok.net/de": ("ok.net", "/de", "net/", True),
             "http://notok.net": ("notok.net", "", None, False), "x://casino.example/a": ("casino.example", "/a", None, True),
             "no address": ("", "", None, False), None: ("", "", None, False), "": ("", "", None, False),
             "http://soup.example/?u=http://b.net/": ("soup.example", "/", None, False),
             "http://" + "long" * 50_000: ("long" * 50_000, "", None, False)}
    pages = spark.createDataFrame([(u, "x") for u in [*cases, "no address"]], "url string, host string")
    got = urls.judge_addresses(pages, model, rules).collect()
    assert len(got) == len(cases) + 1
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["blocked"]) == cases[r["row"]["url"]], r["row"]["url"][:50]


def test_nothing_learned_blocks_nothing(spark):
    one_kind = spark.createDataFrame([("http://a", 1)], "url string, unwanted int")
    for labelled in (one_kind, one_kind.where("false")):
        assert urls.learn_addresses(labelled) is None
    assert not urls.judge_addresses(one_kind, None, []).first()["blocked"]
