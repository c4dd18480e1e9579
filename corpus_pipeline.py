"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder of the tables)`` and returns a
DataFrame; ``run`` writes every stage's result as Parquet and reads it again
as the documents of the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestat.llm import decontamination, jobs, language, packing, simhash, tokens, toxicity
from tunestat.sources.tables import read_table
from tunestat.workspace import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters.

    If no document names its language, there is nothing to judge by and all stay.
    """
    profiles = jobs.language_profiles(spark, sf_dir)
    if not profiles.names:
        return docs
    return docs.where(language.detected_language(F.col("text"), profiles)["lang"] != language.UNDETERMINED)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.5 or more."""
    return docs.where(toxicity.toxicity(F.col("text"), jobs.toxicity_model(spark, sf_dir)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates.

    Rows are told apart by a number that is written with them, because ids may
    be null or repeated. Each row is one struct there, so that its column names
    cannot clash.
    """
    folder = new_run_dir(spark, "numbered-documents")
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = simhash.near_duplicate_groups(numbered.select("number", "row.text"), "number", shingle_words=4, max_bits=4)
    firsts = groups.where(F.col("id") == F.col("component_id")).select(F.col("id").alias("number"))
    return numbered.join(firsts, "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in test passages."""
    share = decontamination.benchmark_share(spark, F.col("text"), read_table(spark, sf_dir, "benchmark"))
    # As the argument of a function the share is worked out once, however often it is used there.
    found = F.transform(F.array(share), lambda s: jobs.is_contaminated(s["n_hit"], s["n_words"]))[0]
    return docs.where(~found)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_path(jobs.BPE))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
