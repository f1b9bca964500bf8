"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

import pytest

from cartwheel.llm.spelling import count_letter_runs, spelling_variants
from tests.llm.corpus_rows import empty


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int], ratio: int) -> dict:
    near = {w: [u for u in counts if _near(w, u)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda u: (-counts[u], u), default=None)
        if best is not None and counts[best] >= ratio * counts[w]:
            form[w] = best
    found = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return found


@pytest.mark.parametrize("ratio", [2, 10])
def test_variants_match_a_comparison_of_all_words(spark, ratio):
    rng = random.Random(1)
    counts = {"": 3, "é": 40, "a": 4, "aa": 400, "aaa": 4000, "aaaa": 9, "aab": 40_000, "straße": 5, "strasse": 5,
              "z" * 3000: 2, "z" * 2999: 20}
    counts |= {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 20, 20, 300, 4000])
               for _ in range(300)}
    rows = [(w, n) for w, n in counts.items()] + [(None, 7)]
    words = spark.createDataFrame(rows, "word string, n long").repartition(4)
    assert {r.word: tuple(r)[1:] for r in spelling_variants(words, ratio).collect()} == _expected(counts, ratio)


def test_runs_of_letters_are_counted_without_case(spark):
    texts = ["Élan-vital ÉLAN élan", "élan2élan ŝelan ELAN", None, "", "no xlan", "über÷über×uber ab"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.word: r.n for r in count_letter_runs(docs, min_length=4, min_count=1).collect()}
    # A-Z alone lose their case, and the signs between the letters from U+00C0 on count as letters.
    assert got == {"Élan": 2, "élan": 3, "vital": 1, "elan": 2, "xlan": 1, "über÷über×uber": 1}
    assert count_letter_runs(docs, min_length=4).count() == 3


def test_no_words_give_no_variants(spark):
    assert spelling_variants(count_letter_runs(empty(spark))).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a", 1)], "word string, n long"), ratio=1)
