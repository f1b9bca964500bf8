"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use themselves, to show that they may clash.
SCHEMA = "doc_id long, text string, source string, size string, kept string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented prose: random words in sentences and lines."""
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(rng.choice(["ka", "lo", "mi", "ten", "ru", "sé", "po"]) for _ in range(rng.randint(1, 4)))
        out.append(word + (rng.choice([". ", ".\n", ", "]) if i % 7 == 6 else " "))
    return "".join(out).strip()


def edited(text: str, seed: int, changes: int) -> str:
    """``text`` with some words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(spark: SparkSession) -> DataFrame:
    base = prose(1, 120)
    texts = [prose(i, 20 + 5 * i) for i in range(2, 40)]
    texts += [base, base, base.upper(), base.replace("a", "A", 3)]
    texts += [edited(base, s, s % 9) for s in range(30)]
    texts += [None, None, "", " \n\t ", "one", "One", "two words", "no break", prose(99, 9000)]
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 4}", "x", None, None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
