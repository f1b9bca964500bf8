"""The Jaccard join by adaptive prefixes against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cartwheel.llm import jaccard
from tests.llm.corpus_rows import corpus, edited, empty, prose
from tests.llm.test_duplicates import _groups, _texts


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 50)])
def test_groups_match_all_pairs(spark, words, percent):
    docs = corpus(spark)
    sets, group = _groups(_texts(docs), words, percent)
    got = jaccard.jaccard_components(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), g) for i, g in group.items()}
    assert len(got) == len(group) > len(set(group.values())) + 10


def test_a_crowd_with_members_unlike_its_representative(spark):
    base = prose(5, 150)
    rows = [(i, edited(base, i, i % 14)) for i in range(500)]
    rows += [(1000 + i, edited(rows[13][1], 2000 + i, 2)) for i in range(40)]  # near one outlier only
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    _, group = _groups(_texts(docs), 4, 85)
    assert {r.doc_id: r.component_id for r in jaccard.jaccard_components(docs, 4, 85).collect()} == group


def test_longer_prefixes_keep_every_similar_pair():
    rng = random.Random(3)
    df = np.array([rng.choice([2, 2, 3, 9, 40]) for _ in range(400)])
    rank = np.lexsort((np.arange(400), df))
    for _ in range(300):
        a = rng.sample(range(400), rng.randint(1, 60))
        b = list({*rng.sample(a, max(1, len(a) - rng.randint(0, 4))), *rng.sample(range(400), rng.randint(0, 4))})
        if 100 * len({*a} & {*b}) < 80 * len({*a} | {*b}):
            continue
        chosen = []
        for s in (a, b):
            ordered = [t for t in rank.tolist() if t in s]
            length, matches = jaccard._prefix(df[ordered], len(ordered), 80)
            chosen.append(({*ordered[:length]}, matches))
        (x, m), (y, n) = chosen
        assert len(x & y) >= min(m, n)


def test_odd_rows_of_the_jaccard_join(spark):
    assert jaccard.jaccard_components(empty(spark)).count() == 0
    rows = [("b", "A b c d e f g"), ("b", "a b c d e f g"), ("a", "a b c d e f g"), (None, "a b c d e f g"),
            (None, "alone here"), ("x", None), ("y", " \n")]
    got = jaccard.jaccard_components(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id or "", r.n_shingles, r.component_id or "") for r in got) == [
        ("", 1, ""), ("", 3, "a"), ("a", 3, "a"), ("b", 3, "a"), ("b", 3, "a"), ("x", 0, "x"), ("y", 0, "y")]
