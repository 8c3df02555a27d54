"""Benchmark decontamination by Wu-Manber search for many test passages at once.

The patterns are windows of 13 consecutive words of the benchmark items (a shorter item is
one window). Texts and patterns are reduced to lower-case words between single spaces, so
an occurrence always starts and ends at word edges.

The search looks at the block of bytes that ends a window-sized stretch of text. A shift
table says how far the stretch can move before any pattern could end there, which skips
most positions unread. Where the shift is zero, the block selects a bucket of patterns and
each is compared directly.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.tasks import map_batches
from funnelcast.llm.wordhash import word_table

WINDOW_WORDS = 13
# A document is contaminated when at least this part of its words lies in benchmark windows.
CONTAMINATED_ONE_IN = 20
# Benchmark text searched for in one pass; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

# Every ASCII character that is neither a digit nor a letter separates words.
_TABLE = word_table(bytes(i for i in range(128) if not chr(i).isalnum()))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


class _Patterns:
    """Shift table and buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.size = min(map(len, patterns))
        distinct = sum(map(len, patterns)) / WINDOW_WORDS
        self.block = max(2, min(self.size, 2 + math.ceil(math.log(distinct + 1, 6))))
        self.default = self.size - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.size + 1):
                piece = pattern[end - self.block:end]
                self.shift[piece] = min(self.shift.get(piece, self.default), self.size - end)
            self.buckets[pattern[self.size - self.block:self.size]].append(pattern)

    def find(self, text: bytes) -> Iterable[tuple[int, bytes]]:
        """``(position, pattern)`` of every occurrence, by position."""
        end, last = self.size, len(text)
        block, shift, default = self.block, self.shift, self.default
        while end <= last:
            piece = text[end - block:end]
            if step := shift.get(piece, default):
                end += step
                continue
            start = end - self.size
            for pattern in self.buckets[piece]:
                if text.startswith(pattern, start):
                    yield start, pattern
            end += 1


class Searcher:
    """Finds the windows of a set of benchmark items in texts."""

    def __init__(self, items: Iterable[tuple[object, str | None]]):
        self.items: dict[bytes, set] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for i in range(max(len(words) - WINDOW_WORDS + 1, min(len(words), 1))):
                self.items[b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" "].add(item)
        # Short patterns would shorten every shift, so each power of two of length has its own tables.
        by_length = defaultdict(list)
        for pattern in self.items:
            by_length[len(pattern).bit_length()].append(pattern)
        self.groups = [_Patterns(patterns) for patterns in by_length.values()]

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """The word ranges that windows cover, joined and in order, and the items they belong to."""
        text = b" " + b" ".join(words) + b" "
        ranges, found = [], set()
        for group in self.groups:
            position = word = 0
            for start, pattern in group.find(text):
                word += text.count(b" ", position, start)
                position = start
                ranges.append((word, word + pattern.count(b" ") - 1))
                found |= self.items[pattern]
        return merged(ranges), found


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``documents`` with the benchmark windows found in each text.

    Adds ``n_words``, ``hit_spans`` (the word ranges covered, from 0, end excluded) and
    ``hit_items`` (the distinct ``item_id`` values as strings, sorted). Nothing is shuffled.
    The benchmark is sent to the executors in parts of about ``pass_bytes``, each searched
    for in its own pass, so its size is bounded whatever the benchmark holds. A null text
    has no words. An item without an id covers words but is not listed; items without
    words match nothing. Further columns of ``documents`` are kept, except earlier ones with
    these three names.
    """
    session = documents.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-total // pass_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = documents.drop("n_words", "hit_spans", "hit_items").withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "hit_spans": F.array().cast("array<struct<start:bigint,end:bigint>>"),
        "hit_items": F.array().cast("array<string>")})
    for i in range(passes):
        items = benchmark.where(part == i).collect()
        found = _search_pass(found, session.sparkContext.broadcast([tuple(row) for row in items]))
    return found


_searchers: dict[str, Searcher] = {}


def _search_pass(documents: DataFrame, items) -> DataFrame:
    """One pass over all texts, adding to what earlier passes found."""
    key = uuid.uuid4().hex

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        if key not in _searchers:
            _searchers.clear()
            _searchers[key] = Searcher(items.value)
        searcher = _searchers[key]
        counts, spans, names = [], [], []
        for text, old_spans, old_items in zip(*(batch.column(c).to_pylist() for c in ("text", "hit_spans", "hit_items")),
                                              strict=True):
            words = words_of(text)
            ranges, found = searcher.search(words)
            counts.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in
                          merged([*ranges, *((s["start"], s["end"]) for s in old_spans)])])
            names.append(sorted({*old_items, *found} - {None}))
        added = [pa.array(counts, pa.int64()), pa.array(spans, _SPANS), pa.array(names, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays([*batch.columns[:-3], *added], batch.schema.names)

    return map_batches(documents, search, documents.schema)


def contamination(hits: DataFrame) -> DataFrame:
    """The verdict per document from ``benchmark_hits``: counts, a digest of the items, and the flag."""
    spans = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (hits.withColumn("n_hit", spans)
            .withColumn("n_items", F.size("hit_items").cast("bigint"))
            .withColumn("items_sha256", F.sha2(F.array_join("hit_items", ","), 256))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))))
