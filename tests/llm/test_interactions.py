"""Filter interactions against a step-by-step replay of every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from cartwheel.llm.interactions import filter_interactions
from tests.llm.corpus_rows import corpus, empty, prose


def _replayed(rows, labels):
    """Every part, order and step worked through with one document after another."""
    text = {r.doc_id: r.text or "" for r in rows}
    first = {}
    for i in sorted(text):
        first.setdefault(text[i], i)
    fails = {}
    for i, t in text.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails[i] = {name for name, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search(r"[#$%&*|]", t)),
            "E": first[t] < i}.items() if bad}
    found, shapley = {}, Counter()
    for part in {r.source or "" for r in rows}:
        own = [r.doc_id for r in rows if (r.source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                shapley[part, name] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(name in fails[i] for i in own) - len(gone),
                    sum(fails[i] == {name} for i in own), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_every_order_equals_its_replay(spark):
    docs = corpus(spark)
    extra = [(100 + i, f"{prose(i, 210)} {'#' * (i % 3)}{'LOUD ' * (i % 7)}", "s1") for i in range(30)]
    extra += [(200 + i, "same words here " * 90, "s2") for i in range(5)] + [(210, "é" * 40 + " A", "s2")]
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string, source string"), True)
    labels = {i: (i % 3 == 0 and 1 or None, i % 5 == 0 and 1 or 0) for i in range(0, 230, 2)}
    rated = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_interactions(docs, rated).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == _replayed(docs.collect(), labels)
    assert len(got) == 600 * len({r.part for r in got})


def test_odd_rows_of_filter_interactions(spark):
    rated = spark.createDataFrame([(1, 1, None), (1, None, 1)], "doc_id long, quality int, toxic int")
    assert filter_interactions(empty(spark), rated).count() == 0
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "", "a")],
                                 "doc_id long, text string, source string")
    got = {r.part: r for r in filter_interactions(docs, rated).collect() if (r.filter_order, r.step) == ("EABCD", 1)}
    assert {part: (r.kept, r.removed, r.good_lost, r.toxic_lost) for part, r in got.items()} == {
        "": (1, 1, 1, 1), "a": (0, 1, 0, 0)}
