"""The corpus jobs over a folder of tables: their columns against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from zlib import crc32

import pytest

from cartwheel.llm import jobs
from tests.llm.corpus_rows import corpus


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = corpus(spark).select("doc_id", "text", "source", "n_chars").selectExpr("*", "'en' AS lang")
    # An invented address in one document.
    docs = docs.selectExpr("doc_id", "CASE WHEN doc_id = 7 THEN concat(text, ' é a.b@mail.example.com 192.0.2.7') ELSE text END AS text",
                           "source", "n_chars", "lang")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "CAST(doc_id % 3 > 0 AS int) AS quality", "CAST(doc_id % 5 = 0 AS int) AS toxic") \
        .write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in jobs.documents(spark, folder).collect()}


def test_personal_data_counts_and_digest(spark, folder, texts):
    at = texts[7].index("a.b@")
    base = f"email:{at}:{at + 20},ip:{at + 21}:{at + 30}"
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert set(rows) == set(texts)
    for i, r in rows.items():
        want = (1, 1, 0, 0, base) if i == 7 else (0, 0, 0, 0, "")
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) == (*want[:4], hashlib.sha256(want[4].encode()).hexdigest())
        assert r.spans == want[4] and r.n_spans == want[0] + want[1]


def test_shards_hold_every_document_once(spark, folder, texts):
    rows = jobs.sharded_documents(spark, folder).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == sorted(texts) and set(slots) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixture_sizes_and_targets(spark, folder, texts):
    rows = jobs.mixed_documents(spark, folder).collect()
    source = {r.doc_id: r.source for r in jobs.documents(spark, folder).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    total, taken = defaultdict(int), defaultdict(int)
    for i, n in size.items():
        total[source[i]] += n
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        assert (r.size, r.source_size) == (size[r.doc_id], total[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(total.values())
    while full := [s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * total[s]]:
        for s in full:
            target[s] = 2.0 * total[s]
        open_ -= set(full)
        left -= sum(target[s] for s in full)
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    assert all(r.target == pytest.approx(target[source[r.doc_id]]) for r in rows) and len(rows) == len(texts)
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 64 for s in names)


def test_toxicity_holds_out_a_fifth_of_the_ids(spark, folder, texts):
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
