"""Repair of conversations. All chat turns are made up for the tests."""

import itertools
import random
import re

from funnelcast.llm.conversations import apply_edits, cheapest_edits, conversation_text, first_faults, repaired_conversations

SOUND = re.compile("(s?(ua)+)?")


def every_repair(messages, faults):
    """Cost and letters of all repairs with up to two insertions at a place, by plain enumeration."""
    places = [("",), ("I",), ("I", "I")]
    for fates in itertools.product("DKR", repeat=len(messages)):
        if any(fate != "D" and fault in ("blank", "duplicate") for fate, fault in zip(fates, faults)):
            continue
        for inserted in itertools.product(places, repeat=len(messages) + 1):
            edits, slots, cost = "", [], 0
            for i, new in enumerate(inserted):
                new = "".join(new)
                edits += new
                slots += ["ua"] * len(new)
                cost += 2 * len(new)
                if i < len(messages):
                    edits += fates[i]
                    cost += {"D": 3, "K": 0, "R": 2}[fates[i]] + (fates[i] != "D" and faults[i] == "truncated")
                    if fates[i] != "D":
                        slots.append(messages[i][0][:1] if fates[i] == "K" else "ua")
            if any(SOUND.fullmatch("".join(roles)) for roles in itertools.product(*slots)):
                yield cost, edits


def test_repairs_equal_enumeration():
    pick = random.Random(3)
    for _ in range(150):
        messages = [(pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["Yes.", "No", " ", "Why?"]))
                    for _ in range(pick.randint(0, 3))]
        faults = first_faults(messages)
        found = cheapest_edits([role[:1] for role, _ in messages], faults)
        assert found == min(every_repair(messages, faults)), messages
        assert SOUND.fullmatch("".join(role[0] for role, _ in apply_edits(messages, found[1])))


def test_a_long_conversation():
    messages = [(("user", "assistant")[i % 2], f"{i}.") for i in range(3000)]
    del messages[1000]
    cost, audit = cheapest_edits([role[0] for role, _ in messages], first_faults(messages))
    # The gap leaves two user messages side by side: an answer is inserted.
    assert cost == 2 and sorted(audit) == ["I"] + ["K"] * 2999
    assert len(apply_edits(messages, audit)) == 3000


def test_report_of_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 5, "assistant", "Sure."), (2, 2, "user", "Help?"), (2, 2, "user", "Help?"), (2, 4, "user", "\t "),
        (3, None, "system", "Be kind."), (3, None, None, None), (3, 7, "user", "And then"),
        (None, 1, "user", "Lost."),
    ]
    df = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id bigint, turn int, role string, text string, audit string")
    out = repaired_conversations(df)
    got = {r.conv_id: r for r in out.withColumn("lines", conversation_text("messages")).collect()}
    short = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.lines) for k, r in got.items()}
    assert short == {
        1: (0, 0, 0, 0, 0, 0, "KK", "user:Hi.\nassistant:Hello."),
        2: (1, 1, 1, 0, 2, 6, "KDDK", "user:Help?\nassistant:Sure."),
        3: (0, 1, 0, 1, 1, 6, "DKKI", "system:Be kind.\nuser:And then\nassistant:"),
        None: (0, 0, 0, 0, 0, 2, "KI", "user:Lost.\nassistant:"),
    }


def test_deleted_messages_leave_their_conversation(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi.", True), (2, 0, "user", "Hi.", None)],
                               "conv_id bigint, turn int, role string, text string, deleted boolean")
    got = {r.conv_id: (r.gaps, r.cost, r.audit, len(r.messages)) for r in repaired_conversations(df).collect()}
    assert got == {1: (0, 0, "", 0), 2: (0, 2, "KI", 2)}
    assert repaired_conversations(df.where("false")).count() == 0
