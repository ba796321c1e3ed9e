"""Spelling variants against a comparison of all pairs of made-up words."""

import random
from collections import Counter

from aerolytics.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(counts, ratio=5):
    """``word``: ``n``, ``n_near``, ``form``, ``form_n`` and ``root``, from all pairs."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def made_up_words():
    pick = random.Random(2)
    words = ["abcdefg", "aaaaaaa", "aaaaaa", "aaaaaaaa", "zzzzzzz", "ÿÿÿÿÿÿ", "àbcdefg", "abcdefÿ"]
    words += ["".join(pick.choice("abcdeé") for _ in range(pick.randint(6, 9))) for _ in range(60)]
    for _ in range(400):
        word, at = pick.choice(words), pick.randint(0, 5)
        words.append(pick.choice([word[:at] + word[at + 1:], word[:at] + pick.choice("abzéÿ") + word[at:],
                                  word[:at] + pick.choice("abzéÿ") + word[at + 1:]]))
    return {w: pick.choice([5, 6, 25, 130, 700, 4000]) for w in words if len(w) >= 6}


def test_variants(spark):
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = spelling.spelling_variants(words).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == plain_variants(counts)
    assert len(rows) == len(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_full_filters_only_cost_time(spark, monkeypatch):
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {frozenset((r.a, r.b)) for r in spelling.near_words(words).collect()}
    monkeypatch.setattr(spelling, "CELLS", 1)
    again = [frozenset((r.a, r.b)) for r in spelling.near_words(words).collect()]
    assert set(again) == near and len(again) == len(near)


def test_counts_of_words(spark):
    texts = ["Straße STRASSE Éclair éclair", None, "", "one-two threefold×fourfold", "x" * 70_000, "threefold " * 9, "ЖЖЖЖЖЖ日本語日本語"]
    docs = spark.createDataFrame([(t, "y", 3) for t in texts], "text string, word string, n int")
    expected = Counter(["straße", "strasse", "Éclair", "éclair", "threefold×fourfold", "x" * 70_000] + ["threefold"] * 9)
    assert {r.word: r.n for r in spelling.word_counts(docs, least_count=1).collect()} == expected
    assert [r.word for r in spelling.word_counts(docs).collect()] == ["threefold"]
