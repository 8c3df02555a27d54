"""Packing tokenized documents into training sequences by minimum bin slack.

Documents become token ids with an end mark and are cut into pieces only where they exceed
a sequence. Which pieces share a sequence depends on their lengths alone, so the plan is
made on the number of pieces of each length: per sequence, a subset-sum search over bitsets
finds the lengths that fill it best next to the longest piece left, and that combination is
repeated while pieces last. There are at most as many lengths as a sequence has tokens, so
the plan is small at any corpus size; the pieces themselves are placed by Spark.
"""

from __future__ import annotations

import re
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcast.llm.tasks import durable, map_batches

SEQUENCE_TOKENS = 2048
END_ID = 0
# Distinct word parts whose ids a task keeps before it starts afresh.
KEPT_PARTS = 600_000

# The tokenizer always divides Latin letters, single digits and marks from each other, and
# nothing else. Quotes and angle brackets may belong to contractions and special tokens.
_MARKS = r"""!"#$%&()*+,\-./:;=?@\[\\\]^_`{|}~"""
_PLAIN = rf"A-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff{_MARKS}"
_PLAIN_TEXT = re.compile(rf"[{_PLAIN} \n]*")
_PARTS = re.compile(rf"[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[{_MARKS}]+")
_OTHER_WORD = re.compile(rf"((?<![^ \n])[{_PLAIN}]*+[^{_PLAIN} \n][^ \n]*)")


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins across spaces or line breaks.

    Texts are taken apart into runs of letters, digits and marks, and each distinct part is
    encoded once. New parts are encoded together as one text: the last token of each part is
    marked as a word's end in the vocabulary. Words with any other character are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.parts: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        # The fast form leaves out where each token lies in the text.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, new: list[str]) -> None:
        """Keep the ids of new parts."""
        if new:
            ids = self._ids(" ".join(new))
            stops = [0, *(4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()]
            data = ids.tobytes()
            self.parts.update(zip(new, [data[a:b] for a, b in zip(stops[:-1], stops[1:], strict=True)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.parts) > KEPT_PARTS:
            self.parts.clear()
        # Plain stretches and other words take turns; most texts are one plain stretch.
        stretches = [[text] if _PLAIN_TEXT.fullmatch(text) else _OTHER_WORD.split(text) for text in texts]
        parts = [[_PARTS.findall(plain.lower()) for plain in stretch[::2]] for stretch in stretches]
        self._learn(list(set().union(*chain.from_iterable(parts)).difference(self.parts)))
        encoded = []
        for stretch, plain in zip(stretches, parts, strict=True):
            found = [b"".join(map(self.parts.__getitem__, part)) for part in plain]
            others = [self._ids(word).tobytes() for word in stretch[1::2]]
            encoded.append(b"".join(chain.from_iterable(zip(found, [*others, b""], strict=True))))
        return encoded


_encoders: dict[str, WordEncoder] = {}


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces.

    A document is its token ids and the end mark; null text is empty and gives the mark alone.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        rows, numbers, lengths, sums = [], [], [], []
        for first in range(0, batch.num_rows, 100):
            texts = [text or "" for text in batch.column("text").slice(first, 100).to_pylist()]
            for row, ids in enumerate(_encoders[tokenizer].encode(texts), first):
                ids += end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    numbers.append(number)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
             pa.array(np.array(numbers, dtype=np.int64) * capacity), pa.array(lengths, pa.int64()),
             pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def fullest_combination(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, at most ``counts[length]`` of each, whose sum is the largest within ``room``.

    Bit ``s`` of ``reach`` says that some combination adds up to ``s``. Longer pieces are
    offered first and preferred, which keeps the short ones for narrow gaps.
    """
    reach, mask = 1, (1 << (room + 1)) - 1
    steps: list[tuple[int, int]] = []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        for _ in range(min(int(counts[length]), room // length)):
            wider = (reach | (reach << length)) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    left, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def sequence_plan(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, given how many there are of each length (index = length).

    Rows are ``length, first, sequence, copies, offset``: pieces of that length, numbered from
    ``first`` on, fill the places from ``sequence`` on, ``copies`` to a sequence from ``offset``
    on. A combination is repeated until one of its lengths runs short, which at least halves
    what is left of it, so there are only a few combinations per possible length.
    """
    left, used = counts.copy(), np.zeros_like(counts)
    capacity, sequence, rows = len(counts) - 1, 0, []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        lengths, copies = np.unique([longest, *fullest_combination(left, capacity - longest)], return_counts=True)
        left[longest] += 1
        times = int((left[lengths] // copies).min())
        offset = 0
        for length, n in zip(lengths.tolist(), copies.tolist(), strict=True):
            rows.append((length, int(used[length]), sequence, n, offset))
            offset += length * n
            left[length] -= n * times
            used[length] += n * times
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame, most: int) -> DataFrame:
    """Number the pieces of each length from 0 without gaps, however many share a length.

    Each length is dealt into about as many parts as a part then has rows.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(1, int(most ** 0.5))))
    dealt = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("place", F.row_number().over(within) - 1).join(firsts, ["length", "part"])
            .withColumn("number", F.col("before") + F.col("place")).drop("part", "place", "before"))


def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset`` in tokens.

    ``tokenizer`` is the path of a tokenizer file that executors can read. Places in a sequence
    follow each other without gaps. Repeated rows are packed each; further columns are ignored
    and an empty table gives no rows.
    """
    pieces = durable(token_pieces(documents, tokenizer, capacity))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").agg(F.count(F.lit(1))).collect():
        counts[length] = n
    names = pieces.columns
    plan = documents.sparkSession.sparkContext.broadcast(sequence_plan(counts))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        rows = plan.value
        # Numbers stay below 2^50, so length and number fit into one sortable key.
        at = np.searchsorted((rows[:, 0] << 50) + rows[:, 1], (length << 50) + number, side="right") - 1
        _, first, sequence, copies, offset = rows[at].T
        turn = number - first
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), pa.array(sequence + turn // copies),
             pa.array(offset + turn % copies * length)], [*names, "sequence_id", "offset"])

    numbered = _numbered(pieces, int(counts.max())).select(*names, "number")
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return map_batches(numbered, place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                        "sequence_id bigint, offset bigint")
