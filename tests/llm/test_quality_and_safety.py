"""Quality rules, grades, toxicity and personal data."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from cartwheel.llm.grading import grade, select_by_grade
from cartwheel.llm.personal import beliefs, personal_data
from cartwheel.llm.rules import quality_rules
from cartwheel.llm.toxicity import label_model, score_toxicity
from tests.llm.corpus_rows import corpus, empty, prose


def test_rule_counts_match_plain_python(spark):
    repeated = spark.createDataFrame([(500, "a b c x a b c y a b c\n\na b\na b\n \n"), (501, "a " * 80), (502, "#$ <x>")],
                                     "doc_id long, text string")
    docs = corpus(spark).select("doc_id", "text").union(repeated)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules(docs, docs.where("doc_id < 0")).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert r.score == 0 and r.kept == (not r.base_failed)  # nothing is trusted


def _judged(spark, n=300):
    """Good prose, insulting prose and junk, made up for the test."""
    rows = []
    for i in range(n):
        text = prose(i, 80 + i % 60)
        words = text.split(" ")
        if i % 3 == 1:
            words[5:5] = ["idiot", "stupid" if i % 2 else "moron"]
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if i % 3 == 0 else " ".join(words), i % 3))
    return spark.createDataFrame(rows, "doc_id long, text string, kind int")


def test_text_unlike_the_trusted_is_rejected(spark):
    docs = _judged(spark)
    got = quality_rules(docs, docs.where("kind = 2 AND doc_id < 200")).join(docs, "doc_id").collect()
    assert all(r.kept == (r.kind != 0) for r in got if not r.base_failed)


def test_a_large_vocabulary_does_not_hide_text_unlike_the_trusted(spark):
    # Made-up words: the trusted documents hold 300,000, the others draw from 2000 of their own.
    good = spark.range(500).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 600), x -> concat('w', id * 600 + x)), ' ') AS text")
    junk = spark.range(1000, 1100).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 60), x -> concat('j', pmod(xxhash64(id, x), 2000))), ' ') AS text")
    got = quality_rules(good.union(junk).union(junk.limit(1)), good).select("doc_id", "kept").collect()
    assert len(got) == 601 and all(r.kept == (r.doc_id < 1000) for r in got)


def test_grades_of_held_out_documents(spark):
    docs = _judged(spark, 1500)
    rated = docs.where("doc_id % 4 > 0").selectExpr("doc_id", "kind AS label")
    got = grade(docs, rated).where("doc_id % 4 = 0").collect()
    assert sum(round(r.expected_grade) == r.kind for r in got) > 0.9 * len(got)
    assert all(r.tails[0] >= r.tails[1] for r in got)
    kept = select_by_grade(docs, rated)
    assert kept.columns == docs.columns and {r.kind for r in kept.collect()} == {1, 2}


def test_grading_without_ratings_keeps_everything(spark):
    docs = corpus(spark)
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int")
    assert select_by_grade(docs, none).count() == docs.count()
    assert select_by_grade(empty(spark), none).count() == 0


def test_toxicity_of_held_out_documents(spark):
    docs = _judged(spark)
    rated = docs.where("doc_id % 4 > 0").selectExpr("doc_id", "CAST(kind = 1 AS int) AS label")
    got = score_toxicity(docs, rated).join(docs, "doc_id").where("doc_id % 4 = 0").collect()
    assert all((r.score >= 0.5) == (r.kind == 1) for r in got)
    odd = score_toxicity(corpus(spark), rated.limit(0)).collect()
    assert {r.score for r in odd} == {0.5} and score_toxicity(empty(spark), rated).count() == 0


def test_label_model_trusts_accurate_voters_more():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.2
    good = [(truth & (rng.random(4000) < 0.7)) | (rng.random(4000) < 0.005) for _ in range(3)]
    copied = good[0] & (rng.random(4000) < 0.95)
    chance = label_model(np.stack([*good, copied], axis=1).astype(np.int64), 0.2)
    assert ((chance > 0.5) == truth).mean() > 0.97
    assert label_model(np.zeros((5, 0), np.int64), 0.3).tolist() == [0.3] * 5


def test_personal_data_patterns_and_what_the_field_adds(spark):
    # Invented contact data in reserved ranges.
    rows = [(i, f"Call +1 (555) 555-01{i:02d} or write to u{i}@mail.example.com from 192.0.2.{i} now.") for i in range(60)]
    rows += [(100, "Call +1 (555) 555-0177 soon. Or later: (555) 555-0177 again."), (101, "Version 4.0 costs 300.1.1.1"),
             (102, None), (103, ""), (104, "card 4111 1111 1111 1111, not 4111 1111 1111 1112")]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[3].base == got[3].spans == "phone:5:22,email:35:54,ip:60:69"
    assert got[100].base == "phone:5:22" and got[100].spans == "phone:5:22,phone:39:53"
    assert got[101].spans == got[102].spans == got[103].spans == ""
    assert got[104].base == "card:5:24"


def test_personal_data_is_found_alike_in_a_corpus_and_in_many_copies_of_it(spark):
    # Invented contact data and rooms; no pattern matches the form 555-123-4567.
    rooms = ", ".join(f"room {i}" for i in range(1001, 1041))
    rows = [(i, f"+155555501{i:02d} or u{i}@mail.example.com or 192.0.2.{100 + i} or 4111111111111111; " * 2) for i in range(40)]
    rows += [(200 + i, f"{rooms}. Again: {rooms}.") for i in range(100)]
    rows += [(100, "Call +15551234567 soon. Or later: 555-123-4567 again.")]
    for copies in (1, 30):
        found = personal_data(spark.createDataFrame(rows * copies, "doc_id long, text string"))
        assert {r.spans for r in found.where("doc_id = 100").collect()} == {"phone:5:17,phone:34:46"}


def test_added_spans_pass_the_check_of_their_kind(spark):
    # Invented numbers and keys.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(i, f"Call +1 (555) 555-01{i:02d} now. Card 4111111111111111 from 192.0.2.{i} here.") for i in range(60)]
    rows += [(200 + i, f'token = "{i:02d}{key[2:]}" or secret: {i:02d}{key[2:]}') for i in range(20)]
    rows += [(100, "Des +1 (826) 555-4081 190.137.223.204 du"), (101, "no 4111111111111112 and 4111111111111112 again"),
             (102, f'token = "{key}" and later {key} alone'), (103, "1" * 300_000 + " " + "a" * 300_000 + "@")]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[100].base, got[100].spans) == ("ip:22:37", "phone:4:21,ip:22:37")
    assert got[101].spans == got[103].spans == ""
    assert (got[102].base, got[102].spans) == ("", "secret:9:49,secret:61:101")
    assert personal_data(empty(spark)).count() == 0


def test_message_passing_is_exact_on_a_chain():
    rng = np.random.default_rng(1)
    own, pair = rng.normal(size=(3, 5)), rng.normal(size=(2, 5, 5))
    joint = np.exp(own[0][:, None, None] + own[1][None, :, None] + own[2][None, None, :]
                   + pair[0][:, :, None] + pair[1][None, :, :])
    joint /= joint.sum()
    want = np.stack([joint.sum(axis=(1, 2)), joint.sum(axis=(0, 2)), joint.sum(axis=(0, 1))])
    assert np.allclose(beliefs(own, np.array([[0, 1], [1, 2]]), pair, rounds=60), want, atol=1e-6)


def test_a_word_may_be_very_frequent(spark):
    junk = [(1000 + i, "BUY!! " * 2000 + prose(i, 30), 0) for i in range(60)]
    docs = _judged(spark).where("kind > 0").union(spark.createDataFrame(junk, "doc_id long, text string, kind int"))
    kept = select_by_grade(docs, docs.selectExpr("doc_id", "kind AS label"))
    assert {r.kind for r in kept.collect()} == {1, 2}
