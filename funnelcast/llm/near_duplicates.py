"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document is the set of its distinct five-word shingles. Documents whose sets have a
Jaccard similarity of at least 0.75 are linked, and links chain into components.

1. Each text gets its set's fingerprint and a signature of 64 MinHash coordinates. Texts
   with equal sets are one member from here on.
2. Every coordinate-value pair is a posting. Two members above the threshold agree in at
   least ``MIN_MATCHES`` coordinates (a pair at exactly 0.75 misses that with a chance of
   about 3 in a million), so a member needs that many values which others hold too, and
   only its rarest values have to be posted: any ``MIN_MATCHES`` agreements include one of
   them. Values that a common passage spreads over many documents are skipped this way.
3. Members that meet in a posting list are compared on whole signatures. What agrees often
   enough forms neighbourhoods, far larger than which no component can be.
4. Inside a neighbourhood the full shingle sets are intersected and exact links kept.

Lists and neighbourhoods of any size are split into blocks, and each pair of blocks is a
group of its own, so no task holds more than two blocks. Tasks return spanning trees of
what they find instead of all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.components import connected_components
from funnelcast.llm.tasks import durable, map_batches, map_sorted_groups
from funnelcast.llm.wordhash import mix, word_hashes, word_table

SHINGLE_WORDS = 5
COORDINATES = 64
MIN_MATCHES = 32
# A link: 100 * |intersection| >= 75 * |union|.
MIN_PERCENT = 75
LIST_BLOCK = 512
TEXT_BLOCK = 128
TEXT_BLOCK_SHINGLES = 250_000

_WORDS = word_table(b" \t\n\x0b\x0c\r")
_random = np.random.default_rng(20)
_PLACE = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _random.integers(0, 1 << 31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSET = _random.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(texts: list[str | None]):
    """For each text, the sorted distinct hashes of its shingles (all words as one if it has fewer)."""
    for words in word_hashes([(text or "").encode().translate(_WORDS) for text in texts]):
        last = len(words) - SHINGLE_WORDS + 1
        if last > 0:
            total = words[:last] * _PLACE[0]
            for i in range(1, SHINGLE_WORDS):
                total += words[i:last + i] * _PLACE[i]
        else:
            total = (words * _PLACE[:len(words)]).sum(keepdims=True) if len(words) else words
        yield np.unique(mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 64 hash functions over the set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    lowest = np.full(COORDINATES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(lowest, (short[i:i + 2048] * _FACTOR + _OFFSET).min(axis=0), out=lowest)
    return lowest


def _describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts, keys, values = [], [], []
    names = zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(), strict=True)
    for name, shingles in zip(names, shingle_sets(batch.column("text").to_pylist()), strict=True):
        counts.append(len(shingles))
        # Only rows that repeat wholly share an empty set.
        keys.append(hashlib.blake2b(shingles.tobytes() or repr(name).encode(), digest_size=16).digest())
        values.append(signature(shingles))
    coordinate = np.arange(COORDINATES, dtype=np.int64) << 32
    flat = (np.array(values, dtype=np.int64).reshape(-1, COORDINATES) + coordinate).ravel()
    postings = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32)), flat)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), postings],
        ["doc_id", "text_key", "n_shingles", "set_key", "postings"])


def _in_block_pairs(df: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deal each group's rows into blocks and send every row to all pairs with its own block.

    Adds ``side`` (the row's block) and ``pair``, the key of the group to compare.
    """
    dealt = df.withColumn("n_blocks", blocks.cast("int")).withColumn(
        "side", F.pmod(F.xxhash64("member"), F.col("n_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return dealt.withColumn("other", other).withColumn(
        "pair", F.xxhash64(key, F.least("side", "other"), F.greatest("side", "other"))).drop("other", "n_blocks")


def _rarest_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Post each member under its rarest shared values, with one byte of every shared coordinate."""
    members, tokens, sizes, sketches = [], [], [], []
    for member, shared in zip(batch.column("member").to_pylist(), batch.column("shared").to_pylist(), strict=True):
        sketch = np.zeros(COORDINATES, dtype=np.uint8)
        for item in shared:
            sketch[item["posting"] >> 32] = 1 + (item["posting"] & 0xFFFFFFFF) % 255
        for item in shared[:len(shared) - MIN_MATCHES + 1]:
            members.append(member)
            tokens.append(item["posting"])
            sizes.append(item["members"])
            sketches.append(sketch.tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(members, pa.int64()), pa.array(tokens, pa.int64()), pa.array(sizes, pa.int64()),
         pa.array(sketches, pa.binary())], ["member", "posting", "members", "sketch"])


class _Forest:
    """Union-find that remembers which links joined two trees."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def join(self, x: int, others: np.ndarray) -> None:
        for y in others:
            if self.root[x] != self.root[y]:
                self.root[self.root == self.root[y]] = self.root[x]
                self.links.append((x, int(y)))

    def columns(self, ids: np.ndarray) -> dict | None:
        if not self.links:
            return None
        a, b = np.array(self.links).T
        return {"a": ids[a], "b": ids[b]}


def _similar_signatures(group: pa.Table) -> dict | None:
    """Spanning links among members of one posting list that agree in enough coordinates."""
    if group.num_rows < 2:
        return None
    ids = group.column("member").to_numpy()
    sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
    forest = _Forest(len(ids))
    for x in range(len(ids) - 1):
        apart = x + 1 + np.flatnonzero(forest.root[x + 1:] != forest.root[x])
        matches = ((sketches[apart] == sketches[x]) & (sketches[x] != 0)).sum(axis=1)
        forest.join(x, apart[matches >= MIN_MATCHES])
    return forest.columns(ids)


def _similar_sets(group: pa.Table) -> dict | None:
    """Spanning links among texts of one group whose full shingle sets are similar enough."""
    if group.num_rows < 2:
        return None
    ids = group.column("member").to_numpy()
    sets = list(shingle_sets(group.column("text").to_pylist()))
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    forest = _Forest(len(ids))
    for x in range(len(ids) - 1):
        if (forest.root == forest.root[x]).all():
            break
        mark = np.zeros(flat.max() + 1, dtype=np.int32)
        mark[flat[starts[x]:starts[x] + sizes[x]]] = 1
        common = np.add.reduceat(mark[flat], starts)
        linked = 100 * common >= MIN_PERCENT * (sizes + sizes[x] - common)
        linked[:x + 1] = False
        forest.join(x, np.flatnonzero(linked))
    return forest.columns(ids)


def _text_rows(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with ``id_key`` and ``text_key``, which tell all rows apart but those that repeat an id and its text."""
    return documents.select(*columns, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id_key"),
                            F.xxhash64("text", F.col("doc_id").isNull()).alias("text_key"))


def _classes(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, first`` for every row.

    ``first`` marks one row of each component: that with the smallest id, or any if none has one.
    """
    texts = _text_rows(documents, "text", F.col("doc_id").cast("bigint").alias("doc_id"))
    described = durable(map_batches(
        texts.select("doc_id", "text_key", "text"), _describe,
        "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, postings array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()))
    # One row stands for all with its set, and its number for the set.
    members = described.groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "text_key", "n_shingles", "postings")).alias("first"))
    members = members.select("set_key", F.col("first.row").alias("member"), "first.doc_id", "first.text_key", "first.n_shingles",
                             "first.postings")

    posted = members.where("n_shingles > 0").select("member", F.explode("postings").alias("posting"))
    shared = posted.groupBy("posting").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rarest = (posted.join(shared, "posting").groupBy("member")
              .agg(F.sort_array(F.collect_list(F.struct("members", "posting"))).alias("shared"))
              .where(F.size("shared") >= MIN_MATCHES))
    lists = map_batches(rarest, _rarest_postings, "member bigint, posting bigint, members bigint, sketch binary")
    lists = _in_block_pairs(lists, "posting", F.ceil(F.col("members") / LIST_BLOCK))
    alike = map_sorted_groups(lists.select("pair", "member", "sketch"), "pair", _similar_signatures, _LINKS,
                              "a bigint, b bigint")

    near = connected_components(alike).withColumnRenamed("node", "member")
    near = near.join(members.select("member", F.coalesce("doc_id", F.lit(0)).alias("id_key"), "text_key", "n_shingles"), "member")
    sizes = near.groupBy("root").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TEXT_BLOCK), F.ceil(F.sum("n_shingles") / TEXT_BLOCK_SHINGLES)).alias("blocks"))
    near = near.join(sizes, "root").select("root", "member", "id_key", "text_key", "blocks")
    found = near.join(texts.select("id_key", "text_key", "text"), ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"])
    compared = _in_block_pairs(found, "root", F.col("blocks"))
    links = map_sorted_groups(compared.select("pair", "member", "text"), "pair", _similar_sets, _LINKS,
                              "a bigint, b bigint")

    component = connected_components(links).withColumnRenamed("node", "member").join(members.select("member", "doc_id"), "member")
    firsts = component.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "member")).alias("first"))
    component = component.join(firsts, "root").select("member", "first")
    classes = members.select("set_key", "member", "doc_id").join(component, "member", "left").select(
        "set_key", F.coalesce("first.doc_id", "doc_id").alias("component_id"), F.coalesce("first.member", "member").alias("first_row"))
    return described.select("doc_id", "text_key", "n_shingles", "set_key", "row").join(classes, "set_key").select(
        "doc_id", "text_key", "n_shingles", "component_id", (F.col("row") == F.col("first_row")).alias("first"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept`` marks the rows
    with that id, all of them where it repeats. A text without words (or null) has an empty set
    and links with nothing. Rows that repeat a ``doc_id`` are told apart only by their texts. A row
    without an id is never marked as kept, since nothing names it; its component is null if no
    row in it has an id. Further columns of ``documents`` are ignored.
    """
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return _classes(documents).select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One whole row of ``documents`` for each group of near duplicates.

    It is the row with the smallest id. Rows without an id stay if no row of their group has one,
    one for each group.
    """
    first = _classes(documents).where("first").select(F.coalesce("doc_id", F.lit(0)).alias("id_key"), "text_key")
    rows = _text_rows(documents, *documents.columns)
    return (rows.join(first, ["id_key", "text_key"], "left_semi").dropDuplicates(["id_key", "text_key"])
            .select(*documents.columns))
