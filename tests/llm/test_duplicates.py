"""Exact and near duplicates, and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import pytest

from cartwheel.llm.exact import drop_exact_duplicates, exact_duplicates
from cartwheel.llm.near import drop_near_duplicates, near_duplicates
from cartwheel.llm.repeats import remove_passages, repeated_passages
from tests.llm.corpus_rows import corpus, edited, empty, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(docs):
    return {r.doc_id: (r.text or "").translate(LOWER) for r in docs.collect()}


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_duplicates_match_grouping_by_text(spark, keep, best):
    docs = corpus(spark)
    texts = _texts(docs)
    got = exact_duplicates(docs, keep, fan_in=2).collect()
    assert len(got) == len(texts)
    for r in got:
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (best(same), len(same), r.doc_id == best(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_dropping_exact_duplicates_keeps_columns_and_one_of_each(spark):
    docs = corpus(spark)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(_texts(docs).values()))
    assert drop_exact_duplicates(empty(spark)).count() == 0


def _groups(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sorted(texts), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return sets, group


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, words, percent):
    docs = corpus(spark)
    sets, group = _groups(_texts(docs), words, percent)
    got = near_duplicates(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert len(set(group.values())) < len(group) - 10


def test_a_crowd_of_near_copies_is_compared_completely(spark):
    base = prose(5, 150)
    docs = spark.createDataFrame([(i, edited(base, i, i % 12)) for i in range(600)], "doc_id long, text string")
    _, group = _groups(_texts(docs), 3, 85)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 85).collect()} == group


def test_near_duplicates_of_odd_rows(spark):
    assert near_duplicates(empty(spark)).count() == 0
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (None, "a b c d e f g"), (None, "alone here"), (4, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == \
        [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (4, 4, True)]
    docs = corpus(spark)
    assert drop_near_duplicates(docs).columns == docs.columns


def test_a_shared_passage_stays_once_and_is_cut_elsewhere(spark):
    passage = " ".join(f"Word{i} and some more of it." for i in range(8))
    rows = [(1, f"Start of one. {passage} End."), (2, f"Another start.\n{passage.upper()}"), (3, prose(3, 80)),
            (4, None), (5, ""), (6, f"{passage}\n{passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    got = sorted((r.doc_id, r.start, r.end, r.words, r.first_doc_id, r.first_start) for r in found.collect())
    size = len(passage)
    assert got == [(2, 15, 15 + size, 48, 1, 14), (6, 0, 2 * size + 1, 96, 1, 14)]
    left = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    assert left == {1: rows[0][1], 2: "Another start.\n", 3: rows[2][1], 4: None, 5: "", 6: ""}
    assert repeated_passages(empty(spark)).count() == 0


def test_a_passage_inside_longer_sentences_is_found(spark):
    shared = re.sub(r"[.,\n]", "", prose(7, 60)).replace("  ", " ")
    rows = [(i, re.sub(r"[.,\n]", "", prose(50 + i, 12 + i)) + f" {shared} " + re.sub(r"[.,\n]", "", prose(80 + i, 15)))
            for i in range(12)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(1, 12))
    for r in got:
        at = rows[r.doc_id][1].index(shared)
        assert at <= r.start and r.end <= at + len(shared) and r.words >= 30 and r.first_doc_id == 0


def test_a_passage_in_every_document_is_found_in_all_but_the_first(spark):
    line = "This made-up notice stands in every single document of the table and has far more than the required words, " \
        "so that all of its later copies are repeats to be removed from it."
    docs = spark.range(3000).selectExpr("id AS doc_id", f"concat('n', id, ' begins here.\n{line}\nEnd of ', id) AS text")
    got = repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == set(range(1, 3000)) and {r.first_doc_id for r in got} == {0}


def test_short_phrases_and_recurring_single_words_are_left_alone(spark):
    shout = "THE!! AND!! OF!! " * 20
    rows = [(1, "Terms apply. " + shout), (2, "Terms apply. " + shout), (3, "Terms apply.")]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
