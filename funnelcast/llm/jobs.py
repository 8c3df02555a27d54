"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html)
as Parquet. The tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets
import warnings
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm import (decontamination, main_text, near_duplicates, neighbours, packing, pseudonyms, quality,
                            secret_scan, sharding, token_counts)
from funnelcast.llm.tasks import durable
from funnelcast.session import warehouse_dir
from funnelcast.sources.marts import read_stored, write_and_reload

SHARDS = 24
SLOT_MAP = "document_slot_map"
PSEUDONYM_KEY_SETTING = "spark.funnelcast.pseudonymKey"
# Only for trials: pseudonyms under a published key can be turned back.
TRIAL_KEY = "trial"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _passing_key() -> str:
    """A random key that is kept nowhere, the same until this process ends."""
    warnings.warn(f"{PSEUDONYM_KEY_SETTING} isn't set, so later runs will give other pseudonyms", stacklevel=3)
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The key in ``spark.funnelcast.pseudonymKey``.

    Without one, a local session takes the trial key and a cluster session a random key, whose
    pseudonyms can't be turned back and hold for this process only.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key:
        return key
    return TRIAL_KEY if spark.sparkContext.master.startswith("local") else _passing_key()


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced under the key in ``spark.funnelcast.pseudonymKey``."""
    changed = pseudonyms.pseudonymised(read(spark, root, "documents"), pseudonym_key(spark))
    return changed.withColumn("n_chars", F.char_length("text"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and which items."""
    hits = decontamination.benchmark_hits(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return decontamination.contamination(hits).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, with shards near equal in bytes.

    The map of slots is stored beside the marts of ``root``. A later run starts from it and moves
    only the slots that new documents have made too heavy.
    """
    portions = durable(sharding.slotted(read(spark, root, "documents")))
    store = warehouse_dir(spark, root)
    try:
        known = read_stored(spark, store, SLOT_MAP)
    except FileNotFoundError:
        known = None
    slot_map = sharding.updated_map(known, durable(sharding.slot_loads(portions)), SHARDS)
    if slot_map is not known:
        slot_map = write_and_reload(spark, slot_map, store, SLOT_MAP)
    return sharding.sharded(portions, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from two thirds of the labels."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    model = quality.train(documents, read(spark, root, "labels"))
    return quality.quality_scores(documents, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.token_counts(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document and which one stays."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces packed into sequences of up to 2048 tokens."""
    return packing.packed_sequences(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.page_texts(read(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where secrets lie in every document, and how many of each form that gives them away."""
    found = secret_scan.secret_spans(read(spark, root, "documents"))

    def of_kind(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda s: s.kind != secret_scan.RANDOM)
    return found.select(
        "doc_id", *map(of_kind, (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)),
        F.sha2(secret_scan.spans_text(by_form), 256).alias("base_sha256"), secret_scan.spans_text("spans").alias("spans"))
