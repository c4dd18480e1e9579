"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import chat, compression, decontamination, language, neighbours, packing, sharding, simhash, tokens, toxicity
from .sampling import fold

BPE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARDS = 40


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose four-word SimHash fingerprints link at four bits or fewer, with the smallest id reachable."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Trained on labelled documents outside fold 0."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity.learn_toxicity(docs.where(fold(F.col("doc_id")) != 0).join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; fold 0 was held out of training."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, root))
    return (read_table(spark, root, "documents")
            .select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def language_profiles(spark: SparkSession, root: str) -> language.Profiles:
    """Learned from documents outside fold 0."""
    return language.learn_profiles(read_table(spark, root, "documents").where(fold(F.col("doc_id")) != 0))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; fold 0 was held out of training."""
    found = language.detected_language(F.col("text"), language_profiles(spark, root))
    return (read_table(spark, root, "documents")
            .select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether there are more than 512."""
    count = tokens.token_count(F.col("text"), tokens.tokenizer_path(BPE))
    return (read_table(spark, root, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; fold 1 was held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == 1
    return (compression.score_texts(spark, docs, ~held_out).withColumnRenamed("id", "doc_id")
            .withColumn("held_out", fold(F.col("doc_id")) == 1))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    found = neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.withColumnRenamed("id", "vec_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    return packed_digests(packing.pack_documents(read_table(spark, root, "documents"), tokens.tokenizer_path(BPE)))


def packed_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Formatted conversations as a reader gets them back: turns, loss text and sizes."""
    records = chat.turn_records(conversations)
    return chat.chat_digests(chat.format_chats(records, "id", "record")).withColumnRenamed("id", "conv_id")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth or more of a document's words stand in test passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """How many words of each document stand in test passages of 13 words, and whether they are a twentieth of it."""
    hits = decontamination.benchmark_hits(spark, docs, read_table(spark, root, "benchmark"), window=13)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (hits.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Test passages in every document."""
    return benchmark_overlap(spark, read_table(spark, root, "documents"), root)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 40 shards along a Hilbert curve through language, source and size."""
    docs = read_table(spark, root, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       "lang", "source")
    rows = sharding.with_named_cells(spark, rows, ["lang", "source"])
    cells = [F.col("lang_cell"), F.col("source_cell"), sharding.sized_cell(F.col("size"), 8)]
    found = sharding.hilbert_shards(spark, rows, cells, ["text_crc32", "doc_id"], SHARDS)
    return found.select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
