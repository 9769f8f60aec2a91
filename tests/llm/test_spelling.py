"""Spelling variants against a comparison of all pairs of words."""

import random

from streamtally.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    out = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return out


def grouped(spark, words):
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    return {tuple(r) for r in spelling.group_spellings(df).collect()}


def test_near_words_forms_and_roots(spark):
    # Made-up words over few letters, so that many lie close and runs of equal letters are common.
    draw = random.Random(2)
    words = {"".join(draw.choices("aabé", k=draw.randint(5, 9))): draw.randint(3, 400) for _ in range(500)}
    words |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "aaaaaaaaa": 48}  # a chain of forms
    words |= {"q" * 3000: 3, "q" * 2999 + "r": 9}  # very long words
    assert grouped(spark, words) == expected(words)


def test_acceptor_shares_endings_and_ranks_words():
    words = sorted({a + b for a in ("walk", "talk", "balk") for b in ("", "ed", "ing", "s")})
    machine = spelling.Acceptor(words)
    assert machine.accepts[machine.start] == len(words)
    assert len(machine.arcs) < 12
    pairs = {frozenset((words[a], words[b])) for a, b in machine.pairs()}
    assert pairs == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_vocabulary_keeps_long_frequent_words(spark):
    runs = [("plain",)] * 3 + [("other",)] * 2 + [("four",)] * 9 + [(None,), ("",)]
    df = spark.createDataFrame(runs, "word string")
    assert [tuple(r) for r in spelling.vocabulary(df).collect()] == [("plain", 3)]
    assert grouped(spark, {"alone": 5}) == {("alone", None, "alone", 5, 0, None)}
    assert spelling.group_spellings(spelling.vocabulary(df.limit(0))).count() == 0
