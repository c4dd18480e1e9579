"""Every stage of the corpus pipeline on odd rows, and the whole of it on small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunestat.llm import packing, tokens

PASSAGE = "the quick brown fox jumps over the lazy dog while seven ships sail past"
COLUMNS = "doc_id bigint, text string, lang string, source string, row_number string, row string, number string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: null and repeated ids, a test passage, and column names that stages use themselves."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(None, PASSAGE), (None, "rain fell over the northern hills again and again"), (7, PASSAGE + " today"),
            (7, "late trains wait outside the old station at night"), (8, None), (9, " 12 "), (10, "word " * 30_000)]
    docs = spark.createDataFrame([(i, t, "en", "s", "a", "b", "c") for i, t in rows], COLUMNS)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("1", PASSAGE)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in (7, 10)], "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_rows_are_judged_not_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert left.columns == docs.columns
    assert {r["text"] for r in docs.collect()} - {r["text"] for r in left.collect()} == {PASSAGE, PASSAGE + " today"}
    left = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs), folder)
    assert left.columns == docs.columns and left.where("row_number = 'a' and number = 'c'").count() == left.count()
    assert {r["text"] for r in left.collect()} == {r["text"] for r in docs.collect()} - {" 12 "} | {" 12 "}


def test_documents_without_letters_go_unless_no_language_is_known(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert {r["text"] for r in docs.collect()} - {
        r["text"] for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()} == {None, " 12 "}
    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == docs.count()


def test_toxic_stage_keeps_columns_and_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns and set(left.collect()) <= set(docs.collect())


def test_whole_pipeline_packs_what_is_left(spark, folder, data_dir):
    pieces = corpus_pipeline.run(spark, folder)
    assert set(pieces.columns) == {"doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"}
    whole = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    per_doc = whole.groupBy("doc_id").agg(F.sum(F.octet_length("tokens") / 4).alias("n"), F.first("doc_tokens").alias("t"))
    assert per_doc.count() > 50 and per_doc.where("n != t").count() == 0


def test_stages_on_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert packing.pack_documents(spark.read.parquet(f"{tmp_path}/documents.parquet"),
                                  tokens.tokenizer_path("byte_bpe_50k.json")).count() == 0
