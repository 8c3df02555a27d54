"""Text operators against brute-force versions. All texts, items and personal data are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcast.llm import decontamination, near_duplicates, packing, quality, token_counts
from funnelcast.llm.wordhash import BLOCK_BYTES, word_hashes

SCHEMA = "doc_id bigint, text string, n_words string, score string, root string"
ODD_TEXTS = [None, "", " \n ", "one", "one", "Straße café 你好, 世界! İstanbul ΑΣ", "a\x1cb \x85 c\xa0 d  \n\n e \t f",
             "<|endoftext|> a  <|endoftext|>b <|startoftext|>", "x" * 30_000, "word " * 9_000, "don't  we'll 1234 +-*/"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def real(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/documents.parquet")


def texts_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_word_hashes_follow_words_across_blocks():
    long = b"ab " * BLOCK_BYTES + b"cd"
    texts = [b"ab cd ab", b"", b"   ", b" cd  ab ", long, b"z" * (BLOCK_BYTES + 9), b"ab"]
    hashes = list(word_hashes(texts))
    assert [len(h) for h in hashes] == [len(t.split()) for t in texts]
    ab, cd = hashes[0][:2]
    assert hashes[0][2] == ab and list(hashes[3]) == [cd, ab] and hashes[6][0] == ab
    assert (hashes[4][:-1] == ab).all() and hashes[4][-1] == cd and ab != cd


def brute_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_contamination(rows, items):
    windows = [(i, w[k:k + 13]) for i, t in items for w in [brute_words(t)] for k in range(max(len(w) - 12, min(len(w), 1)))]
    out = {}
    for doc, text in rows:
        words, hit, found = brute_words(text), set(), set()
        joined = " " + " ".join(words) + " "
        for item, window in windows:
            if " " + " ".join(window) + " " in joined:
                for k in range(len(words)):
                    if words[k:k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(str(item))
        out[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(words))
    return out


def found_contamination(docs, items, **options):
    hits = decontamination.benchmark_hits(docs, items, **options)
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
            for r in decontamination.contamination(hits).collect()}


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_contamination_matches_plain_search(spark, pass_bytes):
    passage = " ".join(f"w{i}" for i in range(20))
    items = [(1, passage), (2, passage.upper()), (3, "Short, item"), (10, "a"), (4, None), (5, "..."), (6, "w3 w4 w5"), (3, "é É")]
    texts = [None, "", passage, "x " + passage + " y " * 900, "short item short item", "shorts item", "A b-a", "É é É",
             " ".join(f"w{i}" for i in range(12)), "w3 w4 w5 " * 3, "\n".join(passage.split()) + "!"]
    found = found_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"),
                                pass_bytes=pass_bytes)
    assert found == brute_contamination(list(enumerate(texts)), items)


def test_contamination_on_whole_tables(spark, real, data_dir):
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    found = found_contamination(real, items)
    assert found == brute_contamination(texts_of(real), [tuple(r) for r in items.select("item_id", "text").collect()])
    assert any(r[4] for r in found.values())


def test_contamination_without_items(spark, real):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert not any(r[1] or r[4] for r in found_contamination(real, nothing).values())


def brute_components(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    root = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 75 * large:
                common = len(sets[a] & sets[b])
                if 100 * common >= 75 * (small + large - common) and root[a] != root[b]:
                    low, high = sorted((root[a], root[b]))
                    root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d], root[d] == d) for d in sets}


def found_components(df):
    rows = near_duplicates.near_duplicates(df).collect()
    assert len(rows) == df.count()
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}


def test_near_duplicates_match_all_pairs(spark, odd):
    assert found_components(odd.dropDuplicates(["doc_id"])) == brute_components(texts_of(odd.dropDuplicates(["doc_id"])))


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    """Edited copies of one text, a chain of ever later copies and a common passage, over many blocks."""
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "TEXT_BLOCK", 8)
    random = np.random.default_rng(1)
    base = [f"b{i}" for i in range(150)]
    texts = [None, "", "a b", "A b", "a b c"]
    for i in range(120):
        copy = base.copy()
        for j in random.choice(150, random.integers(1, 6), replace=False):
            copy[j] = f"e{i}-{j}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"c{j}" for j in range(i * 10, i * 10 + 120)) for i in range(20)]
    texts += [" ".join([f"u{i}-{j}" for j in range(100)] + base[:60]) for i in range(60)]
    assert found_components(documents(spark, texts)) == brute_components(list(enumerate(texts)))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(documents(spark, []).where("false")).collect() == []
    assert found_components(documents(spark, [None, ""])) == {0: (0, 0, True), 1: (0, 1, True)}


def test_copies_stay_linked_beside_rows_without_id(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (7, "A b c d e f"), (None, "alone"), (9, "other words")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id or 0, r.component_id or 0, r.kept) for r in found)) == [
        (0, 0, False), (0, 5, False), (5, 5, True), (7, 5, False), (9, 9, True)]


def test_repeated_ids_with_different_texts(spark):
    """Near copies stay linked whatever other texts their ids have, also null and empty ones."""
    words = [[f"w{i}-{j}" for j in range(200)] for i in range(12)]
    rows = [(i, " ".join(w)) for i, w in enumerate(words)] + [(100 + i, " ".join([*w[:-4], "x"])) for i, w in enumerate(words)]
    rows += [(100 + i, " ".join([*words[(i + 1) % 12][:-3], "y"])) for i in range(12)] + [(0, None), (0, ""), (1, None), (100, " "), (100, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.n_shingles) == sorted(
        [(i, i) for i in range(12)] + [(100 + i, i) for i in range(12)] + [(100 + i, (i + 1) % 12) for i in range(12)])
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found if not r.n_shingles) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (100, 100, True), (100, 100, True)]


def test_distinct_documents_keep_one_whole_row_a_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text, "a"), (5, text, "b"), (7, text + " x", "c"), (None, text, "d"), (None, "alone", "e"), (None, "alone", "f"),
            (None, "Alone", "g"), (0, "other words", "h"), (None, "other words", "i"), (9, None, "j"), (9, None, "k"), (None, None, "l")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = near_duplicates.distinct_documents(docs)
    assert found.columns == docs.columns
    found = [tuple(r) for r in found.collect()]
    assert all(r in rows for r in found)
    assert sorted((r[0] or -1, (r[1] or "").lower()) for r in found) == [(-1, ""), (-1, "alone"), (-1, "other words"), (5, text), (9, "")]
    assert (0, "other words", "h") in found


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("frequent, chars", [(token_counts.FREQUENT, token_counts.FREQUENT_CHARS), (20, 5)])
def test_token_counts_equal_the_tokenizer(spark, odd, monkeypatch, frequent, chars):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    monkeypatch.setattr(token_counts, "FREQUENT_CHARS", chars)
    path, own = tokenizer("byte_bpe_50k.json")
    for df in (odd, documents(spark, ODD_TEXTS)):
        rows = Counter((i, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in texts_of(df))
        found = token_counts.token_counts(df, path).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == rows
        assert all(r.over_limit == (r.n_tokens > 1024) for r in found)
    assert token_counts.token_counts(odd.where("false"), path).count() == 0


def check_packing(df, capacity=2048):
    path, own = tokenizer("word_bpe_49k.json")
    expected = Counter()
    for doc, text in texts_of(df):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            expected[doc, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.packed_sequences(df, path, capacity).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert all(n <= capacity for n in ends.values())
    return len(ends), -(-sum(ends.values()) // capacity)


def test_packing_places_every_piece(spark, odd):
    sequences, fewest = check_packing(odd)
    assert sequences <= fewest + 2
    check_packing(documents(spark, ODD_TEXTS))
    check_packing(documents(spark, ["same text"] * 300 + ["w " * 3000] * 3), 64)
    assert check_packing(documents(spark, []).where("false")) == (0, 0)


def test_fullest_combination_is_the_best_subset():
    random = np.random.default_rng(2)
    for _ in range(200):
        counts = np.zeros(31, dtype=np.int64)
        for length in random.integers(1, 31, 6):
            counts[length] += 1
        room, sums = int(random.integers(0, 31)), {0}
        for length in np.repeat(np.arange(31), counts).tolist():
            sums |= {s + length for s in sums}
        chosen = packing.fullest_combination(counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(n <= counts[length] for length, n in Counter(chosen).items())


def test_pair_sum_equals_all_pairs():
    random = np.random.default_rng(3)
    model = quality.FactorisationMachine(0.1, random.normal(size=quality.SIZE), random.normal(size=(quality.SIZE, 8)) / 9)
    index, x = random.choice(quality.SIZE, 20, replace=False), random.normal(size=20)
    raw = model.bias + model.weights[index] @ x + sum(
        model.vectors[index[i]] @ model.vectors[index[j]] * x[i] * x[j] for i in range(20) for j in range(i))
    assert model.score(index, x) == pytest.approx(1 / (1 + np.exp(-raw)))


def test_quality_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels)
    rows = quality.quality_scores(docs.select("doc_id", "text"), model).join(labels, "doc_id").where(quality.held_out()).collect()
    right = {q: np.mean([(r.score >= 0.5) == q for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[0] > 0.95 and right[1] > 0.99, right


def test_quality_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where("false")):
        rows = quality.quality_scores(docs, quality.train(docs, known)).collect()
        assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    learnt = labels.where(quality.held_out()).select(F.count("*")).first()[0]
    assert learnt > 0
