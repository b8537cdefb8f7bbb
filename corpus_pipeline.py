"""Turn raw documents into encoded training text.

Each stage takes ``(spark, docs, tables_dir)`` and works on every document the
stage before it kept.  ``run`` writes each stage's result as Parquet and reads it
back for the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm import decontaminate, personal_data, sentencepiece, simhash, toxicity
from ratingscope.llm.common import read_documents
from ratingscope.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.score(docs, toxicity.learn_from(docs, labels))
    return scored.filter("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and what reveals it replaced by its kind."""
    hidden = personal_data.hide_personal_data(docs)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars").cast("long")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, with the text decoded from them."""
    return sentencepiece.encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, folder = read_documents(spark, tables_dir), f"{run_folder(spark)}/corpus-{uuid.uuid4().hex[:8]}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
