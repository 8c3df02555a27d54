"""The training-corpus pipeline: from raw documents to packed token sequences.

Bad documents go first, then all but one of each group of near duplicates, then those that
contain benchmark passages. Personal data is replaced in what remains, and the result is
packed. Each stage is written as Parquet and read back, so a stage never repeats earlier work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm import decontamination, jobs, near_duplicates, packing, pseudonyms, quality
from funnelcast.llm.tasks import shared_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in ``sf_dir``."""
    model = quality.train(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.quality_scores(docs, model).where("score >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, if any has one."""
    return near_duplicates.distinct_documents(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated by the benchmark in ``sf_dir``."""
    hits = decontamination.benchmark_hits(docs, jobs.read(spark, sf_dir, "benchmark"))
    return decontamination.contamination(hits).where("NOT contaminated").select(*docs.columns)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms and lengths brought up to date."""
    return pseudonyms.pseudonymised(docs, jobs.pseudonym_key(spark)).withColumn("n_chars", F.char_length("text")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token pieces with their places in training sequences."""
    return packing.packed_sequences(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("pseudonyms", private_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each run writes to a new shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
