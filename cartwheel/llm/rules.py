"""Quality rules: repetition and length, then likeness to trusted text.

The counts of every word and pair of neighbouring words over trusted documents
and over the whole corpus make two multinomials; a document scores the mean
log-likelihood ratio of its words and pairs under the two, so length does not
count. Only built-in functions run.

Words and pairs are hashed into ``BUCKETS`` counters, so every task sends a
bounded table however large the corpus is. Scores depend on shares, not counts: a
pair with more than a ``BUCKETS``-th of all occurrences outweighs what else falls
into its bucket, at any size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import BREAKS, WORD, words
from cartwheel.operators.sizing import sized
from cartwheel.session import shared_root

BUCKETS = 1_000_000
#: Log ratios are added up as whole numbers of this size, so that order does not count.
UNIT = 1e-9
SYMBOLS = "[#*$%&|<>]"


def _hashed(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``h``, the hashes of the text's words."""
    return docs.select(*keep, words(F.col("text")).alias("w")).select(
        *keep, F.transform("w", lambda x: F.xxhash64(x)).alias("h"))


def _terms(h: Column) -> Column:
    """Hashes of all words and of all pairs of neighbours."""
    pairs = F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1)))
    return F.concat(h, F.slice(pairs, 1, F.greatest(F.size(h) - 1, F.lit(0))))


def _bucket(term: str) -> Column:
    return F.pmod(F.col(term), F.lit(BUCKETS)).alias("bucket")


def log_ratios(docs: DataFrame, trusted: DataFrame, prior: float = 5.0) -> DataFrame:
    """bucket and ratio, log(share in trusted documents / share in all documents)
    in ``UNIT``s, of every bucket of words and pairs whose ratio is not 0.

    ``trusted`` holds doc_ids. The corpus counts are scaled to the size of the
    trusted ones and ``prior`` is added to both, so a bucket with few trusted
    occurrences to be expected stays near 0. Without trusted words there are no rows.
    """
    shared_root(docs.sparkSession)
    ids = trusted.select(F.col("doc_id").alias("_id")).where("_id IS NOT NULL").distinct()
    marked = docs.select("doc_id", "text").join(sized(ids), F.col("doc_id") == F.col("_id"), "left") \
        .withColumn("good", F.col("_id").isNotNull().cast("long"))
    counts = (_hashed(marked, "good").select("good", F.explode(_terms(F.col("h"))).alias("term"))
              .groupBy(_bucket("term")).agg(F.count("*").alias("n"), F.sum("good").alias("good")).checkpoint())
    good, n = counts.agg(F.sum("good"), F.sum("n")).first()
    ratio = F.log((F.col("good") + prior) / (F.col("n") * ((good or 0) / (n or 1)) + prior))
    return counts.where(F.lit(bool(good))).select("bucket", F.round(ratio / UNIT).cast("long").alias("ratio")) \
        .where("ratio != 0")


def _repeated(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``n_repeat_words``: the words that lie in a window of three
    words found twice or more in the text. ``docs`` has h."""
    windows = docs.withColumn("_k", F.sort_array(F.slice(
        F.transform("h", lambda x, i: F.struct(
            F.xxhash64(x, F.get("h", i + 1), F.get("h", i + 2)).alias("k"), i.alias("i"))),
        1, F.greatest(F.size("h") - 2, F.lit(0)))))
    same = lambda x, i: F.coalesce(F.get("_k", i)["k"] == x["k"], F.lit(False))
    starts = windows.withColumn("_s", F.sort_array(F.array_compact(F.transform(
        "_k", lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["i"])))))
    return starts.select(*keep, F.aggregate(
        F.transform("_s", lambda p, i: F.least(F.lit(3), F.coalesce(p - F.get("_s", i - 1), F.lit(3)))),
        F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"))


def quality_rules(docs: DataFrame, trusted: DataFrame, min_words: int = 50, max_repeated: int = 50,
                  min_score: float = -0.1) -> DataFrame:
    """Counts, score and verdict for every row of ``docs``.

    Returns doc_id; n_words; word_chars (characters in words); n_symbols (of
    #*$%&|<>); n_dup_lines (lines with a word that equal an earlier one);
    n_repeat_words (words in three-word windows found more than once);
    base_failed (fewer than ``min_words`` words, or more than ``max_repeated``
    % of them repeated); score (the mean log ratio, 0 without words); and kept:
    not base_failed and a score of at least ``min_score``. A null text is
    empty. ``trusted`` names the trusted documents by doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    plain = ["doc_id", "word_chars", "n_symbols", "n_dup_lines"]
    measured = docs.select(
        "doc_id", "text", F.length(F.regexp_replace(text, BREAKS, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), lines.alias("_lines"), F.xxhash64(text).alias("_text")).withColumn(
        "n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    hashed = _hashed(measured, *plain, "_text").withColumn("n_words", F.size("h").cast("long"))
    plain += ["n_words", "n_repeat_words"]
    # Equal rows are scored together and then dealt out again.
    terms = _repeated(hashed, [*plain[:-1], "_text", "h"]).select(
        *plain, "_text", F.explode_outer(_terms(F.col("h"))).alias("term")).withColumn("bucket", _bucket("term"))
    size = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    scored = (terms.join(sized(log_ratios(docs, trusted)), "bucket", "left").groupBy(*plain, "_text")
              .agg(F.coalesce(F.sum("ratio"), F.lit(0)).alias("_sum"), F.count("*").alias("_terms"))
              .withColumn("score", F.col("_sum") * UNIT / F.col("_terms"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), (F.col("_terms") / size).cast("int")))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= min_score)).alias("kept"), "score")
