"""Text models, tokens, packing, chats and test passages: round trips, brute force and held-out accuracy."""

import json
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestat.llm import chat, compression, decontamination, jobs, language, packing, sampling, tokens, toxicity
from tunestat.sources.tables import read_table

ODD = [None, "", " ", "\n \n", "a", "x  y\n  z", "\x1c a\x1d b", "<|endoftext|> end", "ÀÉ ñ 漢字 😀", "word " * 30_000,
       "nospaces" * 5_000]


@pytest.fixture(scope="module")
def texts(spark):
    """Every odd text twice, under one repeated id, with extra columns named like results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, *rows], "doc_id bigint, text string, score string, tokens int")


def test_language_of_held_out_texts(spark, data_dir):
    got = jobs.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").where("lang is not null")
    right = docs.join(got, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark, texts):
    rows = spark.createDataFrame([("the word and", "en"), ("", "de"), ("le mot", None)], "text string, lang string")
    found = language.detected_language(F.col("text"), language.learn_profiles(rows))
    got = {r["doc_id"]: r["f"] for r in texts.select("doc_id", found.alias("f")).collect()}
    assert [got[i]["lang"] for i in range(5)] == ["und"] * 4 + ["en"]
    assert all(0 <= f["score"] <= 1 for f in got.values())
    nothing = language.detected_language(F.col("text"), language.learn_profiles(rows.where("false")))
    assert {r[0] for r in texts.select(nothing["lang"]).collect()} == {"und"}


def made_up_comments(n, seed):
    """Made-up words; every fifth text holds one of two insults or a word with a telling stem."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 7))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 300))
        if i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(["MUPPET!", "dunce", "grubzig" + rng.choice(words)])
        texts.append(toxicity.words_of(" ".join(text)))
        toxic.append(i % 5 == 0)
    return texts, np.array(toxic)


def test_toxicity_of_held_out_texts():
    texts, toxic = made_up_comments(900, 2)
    model = toxicity.fit(texts[:700], toxic[:700])
    flagged = model.score(texts[700:]) >= 0.5
    assert flagged[toxic[700:]].mean() > 0.9 and flagged[~toxic[700:]].mean() < 0.05


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network(1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    inputs, rows = rng.standard_normal((9, toxicity.INPUTS)), rng.integers(0, 9, (4, 6))
    used, wanted = np.arange(6) < np.array([[6], [3], [1], [5]]), np.array([1.0, 0, 1, 0])

    def loss():
        logit = network.forward(network.tables(inputs), rows, used)
        return np.mean(np.log1p(np.exp(logit)) - wanted * logit)

    found = network.gradients(inputs, rows, used, wanted, 1.0)
    for name, values in network.p.items():
        at = tuple(0 for _ in values.shape)
        kept = values[at]
        values[at] = kept + 1e-2
        high = loss()
        values[at] = kept - 1e-2
        low = loss()
        values[at] = kept
        assert abs(found[name][at] - (high - low) / 2e-2) < 1e-4, name


def test_toxicity_of_odd_texts(spark, texts):
    untrained = toxicity.learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    got = texts.select(toxicity.toxicity(F.col("text"), untrained)).collect()
    assert len(got) == 2 * len(ODD) and all(0 <= r[0] <= 1 for r in got)


def test_token_counts_equal_the_tokenizer(texts):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    got = {r[0]: r[1] for r in texts.select("doc_id", tokens.token_count(F.col("text"), path)).collect()}
    plain = tokens.load_tokenizer(path)
    assert got == {i: len(plain.encode(t or "", add_special_tokens=False)) for i, t in enumerate(ODD)}
    assert "".join(tokens.safe_pieces(ODD[9], 100)) == ODD[9]


def test_token_ids_equal_the_tokenizer_for_any_characters():
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    plain, rng = tokens.load_tokenizer(path), random.Random(6)
    kinds = [" ", "\n", "  ", "'s", "'ll", "a", "Ab", "12", "...", "\u00a0", "\u0301", "\u4e2d", "\U0001f600", "\x1c", "\u2028", "\u0660",
             "<|endoftext|>", "\x85", "\u200b"]
    texts = ["".join(rng.choices([*kinds, chr(rng.randrange(32, 0xD800))], k=rng.randint(0, 40))) for _ in range(3000)]
    got = [ids.tolist() for ids in tokens.load_encoder(path).ids(texts)]
    assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_other_vocabularies_go_through_their_tokenizer():
    path = tokens.tokenizer_path("word_bpe_49k.json")
    encoder = tokens.load_encoder(path)
    assert encoder.ranks is None
    assert encoder.ids(["Hello  there"])[0].tolist() == encoder.tokenizer.encode("Hello  there", add_special_tokens=False).ids


def test_packing_round_trip(spark, data_dir, texts):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text")
    docs = docs.unionByName(texts.select((-1 - F.col("doc_id")).alias("doc_id"), "text").distinct())
    plain, pieces, sequences = tokens.load_tokenizer(path), {}, {}
    for r in packing.pack_documents(docs, path).collect():
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        pieces.setdefault(r["doc_id"], []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(ids)))
    for key, text in docs.collect():
        ids = [i for _, piece in sorted(pieces.pop(key)) for i in piece]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    assert not pieces
    for parts in sequences.values():
        assert [at for at, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    filled = sum(n for parts in sequences.values() for _, n in parts)
    assert max(sum(n for _, n in parts) for parts in sequences.values()) <= 1024
    assert len(sequences) * 1024 < 1.05 * filled


def test_differencing_deals_every_piece_once():
    rng = random.Random(3)
    for windows in (1, 2, 7, 30):
        sizes = [rng.randint(1, 128) for _ in range(rng.randint(1, 200))]
        groups = packing.difference(sizes, windows)
        assert len(groups) <= windows and sorted(i for g in groups for i in g) == list(range(len(sizes)))


def test_context_predictions_sum_to_one():
    codes, times = np.unique(compression.text_codes([b"abracadabra", b"abba", b""], 3), return_counts=True)
    trie = compression.ContextTrie(codes, times.astype(float), 3)
    for context in (b"abr", b"\xff\xffa", b"zzz", b"bra", b"\xff\xff\xff"):
        every = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
        assert abs((10 ** trie.log10(every)).sum() - 1) < 1e-9


def test_language_model_scores_match_plain_counting(spark, texts):
    docs = texts.select("doc_id", "text").unionByName(
        spark.createDataFrame([(50 + i, f"The cat sat on mat {i}") for i in range(40)], "doc_id bigint, text string"))
    got = compression.score_texts(spark, docs, F.col("doc_id") % 3 != 1, frequent_words=5).collect()
    rows = docs.collect()
    split = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for r in rows if r[0] % 3 != 1 for w in split(r[1]))
    share = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    want = {r[0]: (len(split(r[1])), sum(counts[w] > 0 for w in split(r[1])),
                   sum(math.log10(counts[w] + 0.5) - share for w in split(r[1]))) for r in rows}
    assert len(got) == len(rows)
    for r in got:
        size, known, base = want[r["id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (size, known, sum(counts.values()))
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    untrained = compression.score_texts(spark, docs, F.lit(False)).where("id = 4").first()
    assert math.isclose(untrained["score"], -2 * math.log10(256)) and untrained["n_known"] == 0


def test_scores_do_not_depend_on_how_much_of_the_trie_fits(spark, texts):
    docs = texts.select("doc_id", "text").unionByName(
        spark.createDataFrame([(50 + i, f"The cat sat on {'mat' * (i % 7)} {i * i}") for i in range(40)],
                              "doc_id bigint, text string"))
    training = F.col("doc_id") % 3 != 1
    trie, longer = compression.learn_trie(compression.gram_counts(docs.where(training).select("text")), 5, max_grams=60)
    assert trie.order < 5 and len(longer) == 5 - trie.order
    want = sorted((r["id"], r["score"]) for r in compression.score_texts(spark, docs, training).collect())
    for fitting in (60, 1):
        got = sorted((r["id"], r["score"]) for r in
                     compression.score_texts(spark, docs, training, max_grams=fitting).collect())
        assert [i for i, _ in got] == [i for i, _ in want]
        assert all(math.isclose(a, b, rel_tol=1e-9) for (_, a), (_, b) in zip(got, want))


def test_chat_round_trip_and_layouts():
    # Made-up turns that imitate markers, escapes and headers.
    turns = [("user", "\\### Assistant: </turn> ok"), ("assistant", "</turn>\n<turn assistant>\n\\</turn> \\\\<turn"),
             ("a>\nb", ""), ("assistant", "<"), ("assistant", "")]
    text, spans = chat.render(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[s["start"]:s["end"]]) for s in spans] == [t for r, t in turns if r == "assistant"]
    pair = [("user", "q"), ("assistant", "a")]
    for record in ({"prompt": "q", "completion": "a", "meta": {"id": 1}}, {"instruction": "q", "output": "a"},
                   {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
                   {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}):
        assert chat.canonical_turns(json.dumps(record))[1] == pair
    for odd in (None, "no json", "[]", "{}", '{"prompt": "alone"}', "3"):
        assert chat.canonical_turns(odd) == (None, [])


def test_chat_table_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 0, "user", None), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    records = chat.format_chats(chat.turn_records(turns), "id", "record")
    got = {r["id"]: chat.read_turns(r["formatted"]) for r in records.collect()}
    assert got == {1: [("user", ""), ("user", ""), ("assistant", "b")], 2: [("", "x")]}


def naive_hits(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        own = decontamination.words_of(text)
        for low in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[low:low + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item)
    return hit, sorted(found)


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_hits_match_brute_force(spark, part_bytes):
    # Made-up texts over a tiny alphabet, so that phrases overlap and repeat.
    rng = random.Random(part_bytes)
    docs = [(i, " ".join(rng.choices("abcz", k=rng.randint(0, 60)))) for i in range(60)] + [(60, None), (61, "é-B a,C")]
    items = [(str(i), " ".join(rng.choices("abc", k=rng.randint(0, 7)))) for i in range(9)] + [("10", "É b"), ("9", None)]
    items[3] = ("3", "é B")
    got = decontamination.benchmark_hits(
        spark, spark.createDataFrame([*docs, docs[5]], "doc_id bigint, text string"),
        spark.createDataFrame([*items, items[0]], "item_id string, text string"), window=4, part_bytes=part_bytes).collect()
    assert len(got) == len(docs) + 1
    for r in got:
        words = decontamination.words_of(dict(docs)[r["id"]])
        hit, found = naive_hits(words, [i for i in items if i[1]], 4)
        assert r["n_words"] == len(words) and r["items"] == found
        assert {k for s in r["spans"] for k in range(s["start"], s["end"])} == hit
        assert sum(s["end"] - s["start"] for s in r["spans"]) == len(hit)


def test_no_benchmark(spark, texts):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert {tuple(r["spans"]) for r in decontamination.benchmark_hits(spark, texts, nothing).collect()} == {()}


def test_fold_of_missing_keys(spark):
    rows = spark.createDataFrame([(None,), (7,)], "k bigint")
    assert [r[0] for r in rows.select(sampling.fold(F.col("k"))).collect()][0] == 0
