"""Spelling variants: frequent words that differ by one letter, and the form each one belongs to.

All words are walked through a trie at once. A state of the walk is a word, a position in it, a
trie node and the edits made so far; at each level the states are joined with the edges of their
nodes. A state without an edit follows its own word and may turn into any other child once; a
state with its edit spent has to match every further letter. A level reaches as far as the words
below it go together, so long words cost no more levels than short ones, and a walk ends where
one word is left.

An edit in the first half of a word leaves its second half alone. So each word stands in the
trie forwards and backwards, and edits are only tried from its middle on, where few children are
left to turn to.
"""

from __future__ import annotations

import os
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from funnelcast.llm.tasks import durable

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
DOMINANCE = 5

# Marks around the words in the trie: the direction, and an end that keeps any word from being
# the start of another.
_FORWARDS, _BACKWARDS, _END = ">", "<", "."


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in the texts, with A-Z in lower case."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
                       .alias("word"))


def _letter(word: str, position: str, ahead: int = 0) -> F.Column:
    """The letter of ``word`` after ``position`` letters, or one further ahead."""
    return F.col(word).substr(F.col(position) + 1 + ahead, F.lit(1))


@F.pandas_udf(StringType())
def _common_start(first: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([os.path.commonprefix(pair) for pair in zip(first, last, strict=True)])


def _edges(on_own_path: DataFrame) -> DataFrame:
    """``node, letter, child, words, following``: where each letter leads from the nodes in use.

    ``child`` is as far as all words below it go together, so it either parts them or is the
    only word left. ``following`` holds the letters that come second.
    """
    grouped = on_own_path.groupBy("node", _letter("word", "position").alias("letter")).agg(
        F.count(F.lit(1)).alias("words"), F.min("word").alias("first"), F.max("word").alias("last"),
        F.collect_set(_letter("word", "position", 1)).alias("following"))
    return grouped.select("node", "letter", _common_start("first", "last").alias("child"), "words", "following")


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, near``: all pairs of distinct ``words`` one inserted, deleted or replaced letter apart.

    Words have at least ``least_length`` letters. Each pair is given both ways round.
    """
    start = 1 + least_length // 2
    both = F.explode(F.array(F.concat(F.lit(_FORWARDS), "word", F.lit(_END)),
                             F.concat(F.lit(_BACKWARDS), F.reverse("word"), F.lit(_END))))
    states = durable(words.select(both.alias("word")).select(
        "word", F.lit(start).alias("position"), F.substring("word", 1, start).alias("node"), F.lit(0).alias("edits")))
    own_letter = _letter("word", "position")
    own = F.col("letter") == own_letter
    # From the middle of the word itself on; the node also holds its first mark.
    may_edit = F.char_length("node") > F.floor((F.char_length("word") - 2) / 2)
    insert = F.when(F.col("letter") != _END, F.col("position"))
    # Of two words that replace each other's letter, one finds the other.
    replace = F.when((F.col("letter") > own_letter) & (own_letter != _END), F.col("position") + 1)
    # Where in the word a state goes on behind an edge: after its own letter, or at both places of an edit.
    places = F.when(own, F.array(F.col("position") + 1)).otherwise(F.array_compact(F.array(insert, replace)))
    follows = F.when(own, (F.col("edits") == 1) | (F.col("words") > 1)).otherwise((F.col("edits") == 0) & may_edit)
    # Beyond its first letter, the way to the child has to match the word.
    further = F.char_length("child") - F.char_length("node") - 1
    matches = F.when(further > 0, F.col("word").substr(F.col("place") + 1, further)
                     == F.col("child").substr(F.char_length("node") + 2, further)) \
        .otherwise(F.array_contains("following", _letter("word", "place")))

    found = []
    while not states.isEmpty():
        steps = states.join(_edges(states.where("edits = 0")), "node").where(follows).withColumn("place", F.explode(places))
        reached = durable(steps.where(matches).select(
            "word", (F.col("place") + further).alias("position"), F.col("child").alias("node"),
            F.when(own, F.col("edits")).otherwise(1).alias("edits"), "words"))
        found.append(reached.where("words = 1").select("word", F.col("node").alias("near")))
        states = reached.where("words > 1").drop("words")

    def bare(name: str) -> F.Column:
        letters = F.col(name).substr(F.lit(2), F.char_length(name) - 2)
        return F.when(F.col(name).startswith(_FORWARDS), letters).otherwise(F.reverse(letters)).alias(name)

    if not found:
        return words.select("word", F.col("word").alias("near"))
    pairs = reduce(DataFrame.union, found).select(bare("word"), bare("near"))
    return pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))).distinct()


def _followed_to_the_last(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (word, form): where following forms from a word ends.

    Counts grow at least ``DOMINANCE`` times at each step and fit 63 bits, so there are fewer
    than 32 steps; each join doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(5):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = durable(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The frequent words among the occurrences in ``words`` (word) and the forms they vary.

    Returns ``word, form, root, n, n_near, form_n``. Words of at least ``least_length`` letters
    that occur at least ``least_count`` times are compared. A word's form is the most frequent
    word near it (of equals the first in code-point order), if that occurs at least ``DOMINANCE``
    times as often; ``root`` follows the forms to the last and is the word itself where there is
    none. Null words and further columns are ignored; an empty table gives no rows.
    """
    counts = durable(words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= least_count))
    pairs = near_words(counts.select("word"), least_length)
    rarest_last = F.struct((-F.col("n")).alias("order"), F.col("near"))
    nearest = (pairs.join(counts.withColumnRenamed("word", "near"), "near").groupBy("word")
               .agg(F.count(F.lit(1)).alias("n_near"), F.min(rarest_last).alias("most")))
    dominant = -F.col("most.order") >= DOMINANCE * F.col("n")
    described = durable(counts.join(nearest, "word", "left").select(
        "word", F.when(dominant, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("most.order")).alias("form_n")))
    roots = _followed_to_the_last(described.where("form IS NOT NULL"))
    return described.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
