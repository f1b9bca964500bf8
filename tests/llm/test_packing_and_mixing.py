"""Packing, mixing and sharding: exact round trips and laws."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from cartwheel.llm.mixing import apportion, grants, mix_documents, mixture, targets
from cartwheel.llm.packing import pack
from cartwheel.llm.sharding import place_groups, shard
from tests.llm.corpus_rows import corpus, empty, prose


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_pieces_make_up_every_document_and_fill_every_sequence(spark):
    docs = corpus(spark)
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    pieces = pack(docs, _file("byte_bpe_50k.tiktoken"), length=256, turn=64).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(got[p.doc_id]) and p.doc_tokens == len(want[p.doc_id])
        ids = np.frombuffer(p.ids, "<u4").tolist()
        got[p.doc_id] += ids
        sequences[p.sequence_id].append((p.offset, len(ids)))
    assert got == want
    for number, parts in sequences.items():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends == 256 or number == max(sequences)


def test_sources_keep_their_proportions_at_any_point(spark):
    rows = [(i, prose(i, 300), "big" if i % 4 else "small") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    pieces = pack(docs, _file("byte_bpe_50k.tiktoken")).collect()
    source = {r[0]: r[2] for r in rows}
    total, half = Counter(), Counter()
    middle = max(p.sequence_id for p in pieces) // 2
    for p in pieces:
        total[source[p.doc_id]] += len(p.ids) // 4
        half[source[p.doc_id]] += len(p.ids) // 4 * (p.sequence_id < middle)
    share = total["small"] / sum(total.values())
    assert abs(half["small"] - share * sum(half.values())) <= 256


def test_white_space_runs_are_tokenized_as_in_the_whole_text():
    from cartwheel.llm.tokens import word_tokens
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    table = word_tokens(open(_file("byte_bpe_50k.tiktoken"), "rb").read())
    for text in ("a  b", "a \n b", "a\n  b ", " a", "  ", "a \t b  c", "x's  'll", "", "é ü\n\n 12 345", "a b "):
        assert np.frombuffer(table.text(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_added_tokens_in_a_text_have_their_own_ids(spark):
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    # Made-up texts that hold the end mark.
    texts = ["one<|endoftext|>two", "<|endoftext|>", "a  <|endoftext|> b <|endoftext|><|endoftext|>\n", "<|endoftext| >"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pack(docs, _file("byte_bpe_50k.tiktoken")).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert got[1] == [50256, 0]


def test_packing_an_empty_table(spark):
    assert pack(empty(spark), _file("byte_bpe_50k.tiktoken")).count() == 0


def test_targets_share_by_weight_up_to_the_most():
    got = targets({"b": 100, "a": 100, None: 1000, "c": 0}, (5, 2, 1), 1.5, 2)
    assert got == {"a": 200.0, "b": 200.0, "c": 0.0, None: 1400.0}


def test_apportionment_takes_the_highest_quotients():
    assert apportion(np.array([53.0, 24.0, 23.0]), 7).tolist() == [3, 2, 2]
    assert apportion(np.array([0.0, 0.0]), 3).tolist() == [0, 0]


def test_apportionment_equals_one_block_at_a_time():
    draw = np.random.default_rng(5)
    for parties in (1, 2, 3, 9, 40):
        demand = np.round(draw.pareto(1, parties) * 100) * (draw.random(parties) < 0.9)
        had = np.zeros(parties, int)
        for seats in range(1, 200 * bool(demand.sum())):
            had[np.argmax(demand / (2 * had + 1))] += 1
            assert apportion(demand, seats).tolist() == had.tolist()
    assert apportion(np.array([3.0, 1.0]), 4 * 10 ** 10).tolist() == [3 * 10 ** 10, 10 ** 10]


def test_grants_are_whole_blocks_but_for_one_and_full_sources():
    got = grants({"a": 200.0, "b": 1000.0, None: 530.0}, {"a": 100, "b": 5000, None: 900}, 2, 64)
    assert got["a"] == 200 and got["b"] + got[None] == 1530 and {got["b"] % 64, got[None] % 64} == {0, 1530 % 64}
    assert abs(got["b"] - 1000) <= 64


def test_mixture_of_rows_with_nulls_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", 100, "x"), (1, "a", 100, "x"), (2, None, None, "y"), (3, None, 50, None)],
                                 "doc_id long, source string, size long, target string")
    got = mixture(docs, (1,)).collect()
    assert len(got) == 4 and {r.target for r in got if r.source is None} == {100.0}
    assert sorted((r.doc_id, r["size"]) for r in got) == [(1, 100), (1, 100), (2, 0), (3, 50)]
    assert sum(r.taken for r in got) == 375
    assert mixture(docs.limit(0), (1,)).count() == 0


def test_mixture_meets_its_targets_whatever_the_partitions(spark):
    rows = [(i, f"s{i % 3}", 50 + i % 300) for i in range(3000)] + [(3000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    named = docs.where("source IS NOT NULL")
    first, again = (sorted(mixture(named.repartition(n), (5, 2, 1)).select("doc_id", "source", "size", "target", "taken")
                           .collect()) for n in (1, 6))
    assert first == again
    for s in ("s0", "s1", "s2"):
        mine = [r for r in first if r.source == s]
        assert abs(sum(r.taken for r in mine) / mine[0].target - 1) < 0.01
        assert all(r.taken <= 2 * r.size for r in mine)
    assert {r.taken for r in mixture(docs, (5, 2, 1)).where("source IS NULL").collect()} == {0}


def test_a_small_source_meets_its_target_across_many_shards(spark):
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 120 THEN 'a' WHEN id < 240 THEN 'b' ELSE 'c' END AS source",
        "CASE WHEN id < 120 THEN 100L WHEN id < 240 THEN 14L ELSE 50L END AS size")
    got = mixture(docs, (5, 2, 1)).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert len(got) == 3 and all(abs(r["sum(taken)"] - r["max(target)"]) <= 1 for r in got)


def test_mixed_documents_hold_the_words_that_the_mixture_counts(spark):
    docs = corpus(spark)
    mixed = mix_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    words = sum(len((t or "").replace(" ", "_").split()) for t in texts.values())
    taken = 0
    for r in mixed.collect():
        assert r.n_chars == len(r.text) and all(part in texts[r.doc_id] for part in [r.text[:20].split("\n")[0]])
        taken += len(r.text.replace(" ", "_").split())
    assert abs(taken / words - 1.5) < 0.05
    assert mix_documents(empty(spark), (1,)).count() == 0


def test_shards_weigh_the_same_and_slots_are_gapless(spark):
    rows = [(i, prose(i % 700, 30 + i % 50), f"s{i % 5}", i) for i in range(1500)] + [(1500, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").repartition(6)
    got = shard(docs, 4, ["source", "n_chars"]).collect()
    assert len(got) == len(rows)
    size, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        assert r.size == len((rows[r.doc_id][1] or "").encode()) + 1
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[rows[r.doc_id][1]].add(r.shard)
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4
    assert all(len(p) == 1 for p in places.values())


def test_a_text_that_fills_the_table_is_spread(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('other ', id), 'same text') AS text")
    size = Counter()
    for r in shard(docs, 4, ["doc_id"]).collect():
        size[r.shard] += r.size
    assert len(size) == 4 and max(size.values()) < 1.15 * min(size.values())
    assert shard(docs.limit(0), 4, ["doc_id"]).count() == 0


def test_equal_texts_stay_together_where_a_shard_has_room(spark):
    rows = [(i, "copy " * 100 if i < 60 else prose(i, 60), f"https://example.com/{i % 90:03d}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string")
    half = sum(len(t) + 1 for _, t, _ in rows) / 8
    assert 0.3 < 60 * 501 / half < 1
    size, places = Counter(), defaultdict(set)
    for r in shard(docs, 8, ["url"]).collect():
        size[r.shard] += r.size
        places[rows[r.doc_id][1]].add(r.shard)
    assert all(len(p) == 1 for p in places.values())
    assert len(size) == 8 and max(size.values()) < 1.05 * min(size.values())


def test_strings_are_compared_where_they_differ(spark):
    rows = [(i, prose(i, 40), f"https://example.com/{i % 2}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string")
    sides = defaultdict(Counter)
    for r in shard(docs, 2, ["url"]).collect():
        sides[r.shard][r.doc_id % 2] += 1
    assert all(max(c.values()) > 0.95 * sum(c.values()) for c in sides.values())


def test_heavy_groups_choose_the_emptiest_shard():
    places, room = place_groups([50, 90, 80, 60], 2, 150)
    assert places == [0, 0, 1, 1] and room == [10, 10]
    assert place_groups([90, 90, 90], 2, 100) == ([0, 1, None], [10, 10])
