"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is an optional system message and then pairs of a user and an assistant
message. Each message is kept, given another role or deleted, and empty messages may be inserted.
Among all ways to a sound conversation the cheapest is taken, and among equally cheap ones the
one whose letters come first in the alphabet.

One whole number weighs a way: its high digits are the cost, and its low octal digits spell the
edits from the first place on, with zeros after the last. So the smaller number is the cheaper
way or the earlier spelling, and plain minima over the graph of places and roles decide all.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.tasks import map_batches

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

# Where a conversation stands: nothing said yet, or the role of the last message.
START, SYSTEM, USER, ASSISTANT = "", "system", "user", "assistant"
NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_COMPLETE = (START, ASSISTANT)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACES = " \t\n\v\f\r"
_LETTER_OF_DIGIT = str.maketrans("1234", DELETE + INSERT + KEEP + REROLE)

_MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def first_faults(messages: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each ``(role, text)``: blank, seen earlier, or without a closing mark."""
    faults, seen = [], set()
    for message in messages:
        said = message[1].rstrip(_SPACES)
        if not said:
            faults.append(BLANK)
        elif message in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(None if said[-1] in ".!?" else TRUNCATED)
        seen.add(message)
    return faults


def cheapest_edits(initials: Sequence[str], faults: Sequence[str | None]) -> tuple[int, str]:
    """The cost and the letters of the best repair, given each message's role initial and fault."""
    # At most two insertions before each message and at the end pay off.
    width = 3 * (3 * len(initials) + 2)
    spelling = (1 << width) - 1
    first_place = {edit: digit << (width - 3) for digit, edit in enumerate((DELETE, INSERT, KEEP, REROLE), 1)}
    impossible = 1 << (width + 48)

    def then(edit: str, rest: int, extra: int = 0) -> int:
        """The weight of ``edit`` followed by the edits that ``rest`` weighs."""
        letters = rest & spelling
        return rest - letters + (letters >> 3) + first_place[edit] + ((COSTS[edit] + extra) << width)

    def with_insertions(weights: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            weights = {last: min(weight, then(INSERT, weights[NEXT_ROLE[last]])) for last, weight in weights.items()}
        return weights

    weights = with_insertions({last: 0 if last in _COMPLETE else impossible for last in NEXT_ROLE})
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        after, weights = weights, {}
        for last, role in NEXT_ROLE.items():
            ways = [then(DELETE, after[last])]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault else 0
                ways.append(then(KEEP if initial == role[0] else REROLE, after[role], extra))
                if last == START and initial == SYSTEM[0]:
                    ways.append(then(KEEP, after[SYSTEM], extra))
            weights[last] = min(ways)
        weights = with_insertions(weights)
    best = weights[START]
    return best >> width, f"{best & spelling:0{width // 3}o}".rstrip("0").translate(_LETTER_OF_DIGIT)


def apply_edits(messages: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired conversation."""
    repaired, last, rest = [], START, iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        last = SYSTEM if edit == KEEP and last == START and role[0] == SYSTEM[0] else NEXT_ROLE[last]
        repaired.append((role if edit == KEEP else last, text))
    return repaired


def _illegal_neighbours(initials: Sequence[str]) -> int:
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, text): its faults and repair.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate``
    and ``truncated`` count messages by their first fault; ``illegal`` counts neighbours whose
    roles can't follow each other; ``cost`` and ``audit`` describe the repair, one letter an edit;
    ``messages`` is the repaired conversation.

    Messages are taken by turn, those without one first, and in a turn by role and text. A null
    role or text counts as empty. Rows without a ``conv_id`` form one conversation. Where a
    boolean column ``deleted`` is true, the message takes no part, yet its conversation is
    reported, if need be as empty. Further columns are ignored; an empty table gives no rows.
    A conversation has to fit one row, as its repaired form does.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    present = F.when(~F.coalesce("deleted", F.lit(False)), message) if "deleted" in messages.columns else message
    turn = F.col("found.turn")
    conversations = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(present)).alias("found")).select(
        "conv_id", F.transform("found", lambda m: m.role).alias("roles"), F.transform("found", lambda m: m.text).alias("texts"),
        F.coalesce(F.array_max(turn) - F.array_min(turn) + 1 - F.size(F.array_distinct(F.filter(turn, lambda t: t.isNotNull()))),
                   F.lit(0)).cast("bigint").alias("gaps"))

    def repair(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for roles, texts in zip(batch.column("roles").to_pylist(), batch.column("texts").to_pylist(), strict=True):
            said = list(zip(roles, texts, strict=True))
            faults, initials = first_faults(said), [role[:1] for role in roles]
            cost, audit = cheapest_edits(initials, faults)
            rows.append((faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), _illegal_neighbours(initials),
                         cost, audit, [{"role": role, "text": text} for role, text in apply_edits(said, audit)]))
        columns = list(zip(*rows, strict=True)) or [()] * 7
        kinds = [pa.int64()] * 5 + [pa.string(), _MESSAGES]
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *map(pa.array, columns, kinds)],
            ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "messages"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    return map_batches(conversations, repair, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                              "illegal bigint, cost bigint, audit string, "
                                              "messages array<struct<role: string, text: string>>")


def conversation_text(messages: str) -> F.Column:
    """A column of messages as lines ``role:text``."""
    return F.array_join(F.transform(messages, lambda m: F.concat(m.role, F.lit(":"), m.text)), "\n")
