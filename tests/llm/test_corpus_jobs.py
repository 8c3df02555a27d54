"""The corpus jobs over whole folders and the pipeline's stages. All rows are made up for the tests."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelcast.llm import jobs
from funnelcast.llm.decontamination import benchmark_hits, contamination

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def docs(spark, root):
    """Real documents with rows that repeat wholly, in their text or in their id, and with nulls in each column."""
    real = jobs.read(spark, root, "documents").select(*COLUMNS).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).limit(300)
    rows = [(None, None, None, None, None), (None, "A row without an id that says a few words more than once.", "en", None, None),
            (10 ** 9, None, "en", "web", 0), (10 ** 9, "", "en", "web", 0), (10 ** 9 + 1, "word " * 30_000, None, None, None)]
    return real.union(real.limit(20)).union(real.limit(20).withColumn("doc_id", F.col("doc_id") + 10 ** 6)).union(
        spark.createDataFrame(rows, real.schema)).cache()


def counted(df):
    return Counter(tuple(r) for r in df.select(*COLUMNS).collect())


def test_quality_stage_only_takes_rows_away(spark, docs, root):
    kept = STAGES["quality"](spark, docs, root)
    assert kept.columns == COLUMNS
    before, after = counted(docs), counted(kept)
    assert after <= before and 0 < after.total() < before.total()
    assert all(after[row] in (0, n) for row, n in before.items())


def test_near_duplicate_stage_keeps_one_row_a_text(spark, docs, root):
    kept = STAGES["near_duplicates"](spark, docs, root)
    assert kept.columns == COLUMNS
    texts = Counter(" ".join((r.text or "").lower().split()) for r in kept.collect())
    assert counted(kept) <= counted(docs) and all(n == 1 for text, n in texts.items() if text)
    shown = {" ".join((r.text or "").lower().split()) for r in docs.collect()}
    assert len(texts) > 0.5 * len(shown)


def test_decontamination_stage_leaves_clean_rows(spark, docs, root):
    kept = STAGES["decontamination"](spark, docs, root)
    dirty = {r.doc_id for r in contamination(benchmark_hits(docs, jobs.read(spark, root, "benchmark"))).where("contaminated").collect()}
    assert kept.columns == COLUMNS and counted(kept) == counted(docs.where(F.coalesce(~F.col("doc_id").isin(list(dirty)), F.lit(True))))


def test_pseudonym_stage_keeps_all_rows(spark, docs, root):
    secret = spark.createDataFrame([(1, "Write to jane.roe@mail.example now", "en", "web", 1)], docs.schema)
    changed = STAGES["pseudonyms"](spark, docs.union(secret), root)
    assert changed.columns == COLUMNS and changed.count() == docs.count() + 1
    rows = changed.collect()
    assert not any("jane.roe@" in (r.text or "") for r in rows)
    assert all(r.n_chars == (len(r.text) if r.text is not None else None) for r in rows)


def test_packing_stage_places_every_row(spark, docs, root):
    pieces = STAGES["packing"](spark, docs, root).collect()
    assert sum(p.piece == 0 for p in pieces) == docs.count()
    filled = Counter()
    for p in pieces:
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 2048


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_empty_tables(spark, docs, root, name):
    assert STAGES[name](spark, docs.where("false"), root).collect() == []


def test_pipeline_runs_from_documents_to_sequences(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < pieces.select("doc_id").distinct().count() < jobs.read(spark, f"{data_dir}/sf0.001", "documents").count()


def test_sharded_documents_report_their_rows(spark, root):
    rows = jobs.sharded_documents(spark, root).collect()
    source = jobs.read(spark, root, "documents").collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in source)
    assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
    places, sizes = Counter((r.shard, r.slot) for r in rows), Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert max(places.values()) == 1 and set(sizes) == set(range(24)) and max(sizes.values()) < 1.2 * min(sizes.values())
    again = jobs.sharded_documents(spark, root)
    assert {r.map_version for r in again.select("map_version").distinct().collect()} == {max(r.map_version for r in rows)}


def test_document_quality_reports_every_row(spark, root):
    rows = jobs.document_quality(spark, root).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in jobs.read(spark, root, "documents").collect())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows if r.doc_id is not None)


def test_document_secrets_report_spans(spark, root):
    rows = jobs.document_secrets(spark, root).collect()
    assert len(rows) == jobs.read(spark, root, "documents").count()
    for r in rows:
        kinds = Counter(span.split(":")[0] for span in r.spans.split(",") if span)
        assert (kinds["assign"], kinds["access"], kinds["hex"]) == (r.n_assign, r.n_access, r.n_hex)
        assert re.fullmatch("[0-9a-f]{64}", r.base_sha256)


def test_pseudonyms_need_a_key_on_a_cluster():
    """Without a key of its own, a cluster session gets a random one, never the published one."""
    class Conf:
        @staticmethod
        def get(name, default):
            return default

    class Session:
        conf = Conf

        class sparkContext:
            master = "spark://host:7077"

    jobs._passing_key.cache_clear()
    with pytest.warns(UserWarning, match="pseudonymKey"):
        key = jobs.pseudonym_key(Session)
    assert re.fullmatch("[0-9a-f]{64}", key)
    assert jobs.pseudonym_key(Session) == key
    jobs._passing_key.cache_clear()
    with pytest.warns(UserWarning, match="pseudonymKey"):
        assert jobs.pseudonym_key(Session) != key
