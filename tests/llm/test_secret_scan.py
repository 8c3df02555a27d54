"""Secret scans. All credentials and random strings are made up for the tests."""

import base64
import random

from funnelcast.llm.secret_scan import randomness_p, secret_spans


def spans(spark, texts):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_spans(df).collect()}


def test_secrets_by_their_form(spark):
    texts = [
        'é Token = "abcdefgh" end', "password:short", "API_KEY: 'x1.y2.z3/4'", "secret=token :abcdefghij",
        "AKIAABCDEFGHIJKL AKIAABCDEFGHIJK", "0123456789abcdef" * 2 + " 0123456789abcdef", None, "", "ſecret=abcdefghij",
    ]
    found = spans(spark, texts)
    assert {i: [s for s in found[i] if s[0] != "random"] for i in found} == {
        0: [("assign", 2, 19)], 1: [], 2: [("assign", 0, 20)], 3: [], 4: [("access", 0, 16)], 5: [("hex", 0, 32)],
        6: [], 7: [], 8: []}


def random_strings(seed, n):
    pick = random.Random(seed)
    for i in range(n):
        data = pick.randbytes(pick.randint(24, 60))
        yield (data.hex() if i % 2 else base64.b64encode(data).decode().rstrip("="))


def long_words(seed, n):
    pick = random.Random(seed)
    parts = ["tion", "the", "ment", "ing", "ver", "keit", "en", "ous", "and", "er", "-", "/"]
    for _ in range(n):
        yield "".join(pick.choice(parts) for _ in range(pick.randint(8, 16)))


def test_random_strings_are_told_from_writing(spark):
    secrets, words = list(random_strings(1, 300)), [w for w in long_words(2, 3000) if len(w) >= 20]
    found = spans(spark, [f"see {s} there" for s in secrets + words])
    caught = sum(("random", 4, 4 + len(s)) in found[i] for i, s in enumerate(secrets))
    false = sum(bool(found[len(secrets) + i]) for i in range(len(words)))
    assert caught > 0.9 * len(secrets)
    assert false <= 0.02 * (caught + false)


def test_order_is_not_random():
    assert randomness_p("0123456789abcdef" * 3) == 1
    assert randomness_p("-" * 50) == 1
    assert randomness_p("a" * 100_000) == 1
    assert randomness_p(random.Random(1).randbytes(50_000).hex()) < 1e-9


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert secret_spans(df).collect() == []
