"""Spelling variants against brute force, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from sprintlens.llm.spellings import spelling_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    capitals = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(capitals) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found(spark, texts):
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(3)
    got = [tuple(r) for r in spelling_forms(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_variants_match_brute_force(spark):
    pick = random.Random(1)
    words = ["".join(pick.choice("abÉé") for _ in range(pick.randrange(4, 9))) for _ in range(500)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "Straße", "STRAßE", "Ünion", "ünion"]
    texts = [None, "", " 12 34 ", *(" ".join(pick.choices(words, k=40)) + ", x-y" for _ in range(150))]
    assert found(spark, texts) == brute_force(texts)


def test_forms_are_followed_to_the_last(spark):
    chain = ["abcdefgh", "abcdefgX", "abcdefYX", "abcdeZYX", "abcdWZYX", "abcVWZYX"]
    texts = [" ".join([word] * 3 * 2**k) for k, word in enumerate(chain)]
    rows = found(spark, texts)
    assert rows == brute_force(texts) and {r[2] for r in rows} == {"abcvwzyx"}


def test_one_very_long_text_and_word(spark):
    texts = ["letters lettres " * 150_000 + "z" * 1_200_000, "lettters " * 3]
    assert found(spark, texts) == brute_force(texts)


def test_no_words(spark):
    assert found(spark, []) == set() and found(spark, [None, "a b c"]) == set()
