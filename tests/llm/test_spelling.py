"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter

from funnelcast.llm.spelling import document_words, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed, n):
    pick = random.Random(seed)
    words = set()
    while len(words) < n:
        word = "".join(pick.choice(["ab", "ba", "aa", "é", "zu", "b"]) for _ in range(pick.randint(3, 7)))
        for _ in range(3):
            if len(word) >= 6:
                words.add(word)
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "a", "b", "éa"]) + word[at + pick.randint(0, 1):]
    return sorted(words)


def test_near_words_equal_all_pairs(spark):
    words = made_up_words(1, 700)
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    want = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(want) > 900 and len(got) == len(set(got)) and set(got) == want


def test_forms_and_roots(spark):
    pick = random.Random(2)
    counts = {w: pick.choice([4, 5, 6, 30, 160, 900]) for w in made_up_words(5, 300)}
    df = spark.createDataFrame([(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, "")], "word string, n string")
    kept = {w: n for w, n in counts.items() if n >= 5}
    form, near = {}, {}
    for word, n in kept.items():
        others = [w for w in kept if one_edit(word, w)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-kept[w], w), default=None)
        form[word] = best if best and kept[best] >= 5 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    got = {r.word: tuple(r)[1:] for r in spelling_variants(df).collect()}
    assert got == {w: (form[w], root(w), n, near[w], kept.get(form[w])) for w, n in kept.items()}
    assert any(form[form[w]] for w in form if form[w])


def test_words_of_texts(spark):
    df = spark.createDataFrame([(1, "It's ÉCOLE, naïve_text 3rd\nx×y ĀB"), (2, None), (3, "")], "doc_id bigint, text string")
    # Only A-Z change case; letters beyond ÿ part words.
    assert Counter(r.word for r in document_words(df).collect()) == Counter(
        ["it", "s", "École", "naïve", "text", "rd", "x×y", "b"])
    assert spelling_variants(document_words(df)).count() == 0


def test_very_long_words(spark):
    long = "ab" * 30_000
    df = spark.createDataFrame([(w,) for w in (long, long + "c", long + "cc", "b" + long, "other" * 3)] * 5, "word string")
    got = sorted((len(r.word), r.n_near) for r in spelling_variants(df).collect())
    assert got == [(15, 0), (60_000, 2), (60_001, 1), (60_001, 2), (60_002, 1)]
