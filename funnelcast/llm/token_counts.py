"""Token counts of whole texts without producing token ids.

A byte-level tokenizer first splits a text into pre-tokens (a word with the space before
it, or a run of spaces) and then cuts each into pieces on its own. So the pieces of each
distinct pre-token in the corpus are counted once, and a text's tokens are the sum over its
pre-token frequencies.

Most frequencies belong to few pre-tokens. A sample tells which, and their piece counts go to every
task in a table of bounded size. Only the frequencies of all others are shuffled to where their
pre-token is cut. So no pre-token that occurs all over the corpus gathers its documents in one task,
and what the sample misses costs time but changes no result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import repeat
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelcast.llm.tasks import durable, map_batches

# Documents from which frequent pre-tokens are taken.
SAMPLE_ROWS = 50_000
# Pre-tokens whose piece counts every task gets, and their greatest length: 25 million characters at the very most.
FREQUENT = 250_000
FREQUENT_CHARS = 100
# Longer ones may occur anywhere too, so each is cut in up to as many tasks.
LONG_PARTS = 64

# White space as Unicode defines it. The tokenizer divides the other characters further,
# but never joins across these borders.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PRE_TOKENS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


@cache
def _load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(tokenizer: Tokenizer, tokens: list[str]) -> list[int]:
    """How many tokens each pre-token is cut into; a thousand at a time, since their encodings take room."""
    return [len(encoding) for i in range(0, len(tokens), 1000)
            for encoding in tokenizer.encode_batch(tokens[i:i + 1000], add_special_tokens=False)]


def _special(path: str) -> str:
    """A pattern of the strings that the tokenizer takes as one token each; they end the text before them."""
    strings = {token.content for token in _load(path).get_added_tokens_decoder().values()}
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


def _frequencies(text: str, special: str) -> tuple[Counter, int]:
    """How often each pre-token occurs in ``text``, and the number of special strings."""
    parts = re.split(special, text) if special else [text]
    counts = Counter(_PRE_TOKENS.findall(parts[0]))
    for part in parts[1:]:
        counts.update(_PRE_TOKENS.findall(part))
    return counts, len(parts) - 1


def _frequent_pieces(texts: DataFrame, encoder: Tokenizer, special: str) -> dict[str, int]:
    """The most frequent pre-tokens of a sample with the number of tokens that each is cut into."""
    def gather(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: Counter = Counter()
        for text in batch.column("text"):
            counts.update(_frequencies(text.as_py(), special)[0])
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["token", "n"])

    share = min(1.0, SAMPLE_ROWS / max(texts.count(), 1))
    sample = texts.sample(share, seed=0).where("text IS NOT NULL")
    top = (map_batches(sample, gather, "token string, n bigint").where(F.char_length("token") <= FREQUENT_CHARS)
           .groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(FREQUENT).select("token").toArrow())
    tokens = top["token"].to_pylist()
    return dict(zip(tokens, _pieces(encoder, tokens), strict=True))


def _tokens_of(frequencies: DataFrame, tokenizer: str) -> DataFrame:
    """``row, n_tokens`` for each of ``row, token, n``; equal pre-tokens meet and are cut once."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(tokenizer)
        last, last_pieces = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = batch.column("token").dictionary_encode()
            distinct = tokens.dictionary.to_pylist()
            pieces = [last_pieces] if distinct[0] == last else []  # sorted, so only this one was met before
            pieces += _pieces(encoder, distinct[len(pieces):])
            last, last_pieces = distinct[-1], pieces[-1]
            totals = np.array(pieces, dtype=np.int64)[tokens.indices.to_numpy()] * batch.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(totals)], ["row", "n_tokens"])

    part = F.when(F.char_length("token") > FREQUENT_CHARS, F.col("row") % LONG_PARTS).otherwise(0)
    return (frequencies.select("row", "token", "n").repartition("token", part).sortWithinPartitions("token")
            .mapInArrow(cut, "row bigint, n_tokens bigint"))


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer`` is the path of a byte-level tokenizer file that executors can read. A null
    text counts as empty: no bytes, no tokens. Repeated rows are counted each; further
    columns are ignored.
    """
    special = _special(tokenizer)
    frequent = _frequent_pieces(documents.select("text"), _load(tokenizer), special)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals, tokens, times = [], [], []
        for text in batch.column("text"):
            counts, total = _frequencies(text.as_py() or "", special)
            totals.append(total + sum(map(mul, counts.values(), map(frequent.get, counts, repeat(0)))))
            others = [token for token in counts if token not in frequent]
            tokens.append(others)
            times.append([counts[token] for token in others])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()),
             pa.array(tokens, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64()))],
            ["doc_id", "n_bytes", "n_tokens", "token", "n"])

    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = durable(map_batches(rows, count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, token array<string>, n array<bigint>")
                      .withColumn("row", F.monotonically_increasing_id()))
    others = _tokens_of(counted.select("row", F.inline(F.arrays_zip("token", "n"))), tokenizer)
    return (counted.select("row", "doc_id", "n_bytes", "n_tokens").unionByName(others, allowMissingColumns=True)
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
