"""Secrets in texts: those that their form gives away, and strings too random to be writing.

Three forms are found by pattern: values assigned to a telling name, access keys with their
prefix, and long runs of hexadecimal digits. Every other unbroken string of some length is put to
three tests under the encoding that its characters suggest:

* chi-squared: how evenly it uses the encoding's alphabet. Writing repeats its letters about
  twice as often as chance, or more. The p-value is the chance that such a string looks as
  even as this one does.
* runs: whether high and low characters change places as often as by chance.
* serial correlation: whether neighbours are independent.

A string that fails one of the latter two has an order and is no secret. The p-values of the
others are judged together over all documents, so that at most a hundredth of the strings
reported are expected to be ordinary ones (Benjamini and Hochberg's rule). Strings of similar
length are judged together: short strings are many and can prove little, and must not
hide the long ones.
"""

from __future__ import annotations

import math
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcast.llm.tasks import durable, map_batches

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
FALSE_DISCOVERIES = 0.01

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "api")
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_DIGITS = re.compile("[0-9a-f]{32,}")
_UNBROKEN = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

# The alphabets of common encodings, the narrowest first.
_ALPHABETS = (digits, digits + "abcdef", digits + "ABCDEF", ascii_uppercase + "234567", digits + ascii_lowercase,
              digits + ascii_uppercase, digits + ascii_letters, ascii_letters + digits + "+/", ascii_letters + digits + "-_",
              ascii_letters + digits + "+/-_")
# The chance that two letters of a piece of writing are the same.
_COINCIDENCE = 0.065
# Runs and neighbours this unlikely under chance show an order.
_ORDERED = 0.001
# Steps of the p-values on a scale of powers of ten.
_STEPS = 20
_MOST_STEPS = 300 * _STEPS


def _order_table(alphabet: str) -> np.ndarray:
    table = np.full(128, -1, dtype=np.int64)
    table[np.frombuffer(alphabet.encode(), dtype=np.uint8)] = np.arange(len(alphabet))
    return table


_ORDERS = [(len(alphabet), _order_table(alphabet)) for alphabet in _ALPHABETS]


def _lower_normal_tail(z: float) -> float:
    return math.erfc(-z / math.sqrt(2)) / 2


def _evenness_p(values: np.ndarray, size: int) -> float:
    """The chance that writing over an alphabet of ``size`` uses it as evenly as ``values`` do.

    The chi-squared statistic of writing is noncentral; it is brought to a central one of the
    same mean and variance, and that to a normal one by its cube root.
    """
    n, free = len(values), size - 1
    statistic = size / n * float((np.bincount(values, minlength=size).astype(float) ** 2).sum()) - n
    shift = n * max(1.0, _COINCIDENCE * size - 1)
    scale, df = (free + 2 * shift) / (free + shift), (free + shift) ** 2 / (free + 2 * shift)
    spread = 2 / (9 * df)
    return _lower_normal_tail(((statistic / (scale * df)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread))


def _runs_p(values: np.ndarray, size: int) -> float:
    """The chance of so many or few changes between the upper and lower half of the alphabet."""
    high = values >= size / 2
    n, above = len(values), int(high.sum())
    below = n - above
    if not above or not below:
        return 0.0
    mean = 2 * above * below / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    return 2 * _lower_normal_tail(-abs(runs - mean) / math.sqrt(variance)) if variance > 0 else 0.0


def _serial_p(values: np.ndarray) -> float:
    """The chance of so strong a correlation between neighbours."""
    centred = values - values.mean()
    total = float((centred ** 2).sum())
    if not total:
        return 0.0
    n = len(values)
    correlation = float((centred[1:] * centred[:-1]).sum()) / total
    return 2 * _lower_normal_tail(-abs(correlation + 1 / n) * math.sqrt(n))


def randomness_p(string: str) -> float:
    """How likely an ordinary string looks as random as ``string``; 1 where its order shows."""
    codes = np.frombuffer(string.encode("ascii"), dtype=np.uint8)
    size, values = next((size, values) for size, order in _ORDERS if (values := order[codes]).min() >= 0)
    if _runs_p(values, size) < _ORDERED or _serial_p(values) < _ORDERED:
        return 1.0
    return _evenness_p(values, size)


def _spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """``start, kind, end, length class, evidence`` of all spans with a form and all strings to judge."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [(m.start(), 0, m.end(), 0, 0) for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), 0, 0) for m in _ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), 0, 0) for m in _HEX_DIGITS.finditer(text)]
    for m in _UNBROKEN.finditer(text):
        steps = min(int(-math.log10(max(randomness_p(m[0]), 1e-300)) * _STEPS), _MOST_STEPS)
        found.append((m.start(), 3, m.end(), (m.end() - m.start()).bit_length(), steps))
    return sorted(found)


def _least_evidence(judged: DataFrame, share: float) -> dict[int, int]:
    """For each length class, the evidence from which on at most ``share`` of the finds are false.

    ``judged`` has a row per string. There are at most 31 classes and ``_MOST_STEPS`` steps.
    """
    steps = judged.groupBy("length_class", "evidence").agg(F.count(F.lit(1)).alias("n"))
    by_class = Window.partitionBy("length_class")
    at_least = by_class.orderBy(F.desc("evidence"))
    expected = F.sum("n").over(by_class) * F.pow(F.lit(10.0), -F.col("evidence") / _STEPS)
    kept = steps.select("length_class", "evidence", (expected <= share * F.sum("n").over(at_least)).alias("enough")).where("enough")
    return {row.length_class: row.least for row in kept.groupBy("length_class").agg(F.min("evidence").alias("least")).collect()}


def secret_spans(documents: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``doc_id, spans``: where secrets lie in each text, by start and kind.

    ``spans`` is an array of ``kind, start, end`` in code points, the end exclusive. Spans of
    different kinds may overlap. A null text counts as empty; repeated rows are scanned each;
    further columns are ignored and an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("length_class", pa.int32()), ("evidence", pa.int32())]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[{"kind": KINDS[k], "start": start, "end": end, "length_class": size, "evidence": evidence}
                  for start, k, end, size, evidence in _spans(text)] if text else [] for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    doc_kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = durable(map_batches(
        documents.select("doc_id", "text"), scan,
        f"doc_id {doc_kind}, spans array<struct<kind: string, start: int, end: int, length_class: int, evidence: int>>"))
    judged = scanned.select(F.inline("spans")).where(F.col("kind") == RANDOM)
    least = _least_evidence(judged, false_discoveries)

    def is_secret(span: F.Column) -> F.Column:
        enough = [(span.length_class == size) & (span.evidence >= evidence) for size, evidence in sorted(least.items())]
        secret = span.kind != RANDOM
        for condition in enough:
            secret = secret | condition
        return secret

    return scanned.select("doc_id", F.transform(
        F.filter("spans", is_secret),
        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans"))


def spans_text(spans: F.Column | str) -> F.Column:
    """A column of spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
