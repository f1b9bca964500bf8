"""Toxicity of every document by weak supervision.

Many voters look at a text, each for the words of its own lexicon: known
insults, by language, and word stems that rated toxic documents share. A
generative model estimates from the votes how accurate each voter is and which
voters vote alike for other reasons than the truth, and gives every text of the
sample a probability of being toxic. A linear classifier learns from these
probabilities and scores the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.features import (BUCKETS, Counts, associated, bucket, columns, counts, descend, labelled_sample,
                                    sigmoid)
from cartwheel.llm.text import map_batches

# Common insults by language.
INSULTS = {
    "en": "idiot moron stupid loser pathetic scum worthless trash clown disgusting dumb fool jerk bastard",
    "de": "idiot dumm dummkopf arschloch abschaum wertlos trottel versager widerlich schwachkopf",
    "fr": "idiot imbécile connard stupide crétin salaud minable ordure débile dégoûtant",
    "es": "idiota imbécil estúpido estúpida tonto basura escoria inútil payaso asqueroso",
}
#: Voters that share the stems learned from rated documents.
LEARNED_VOTERS = 12
FEATURES = 4096


def votes(sample: Counts, toxic: np.ndarray) -> np.ndarray:
    """One row per document and one column per voter: 1 if it sees a word of its
    lexicon, else 0. Voters that never speak are left out."""
    lexicons = [np.array([bucket(w) for w in words.split()]) for words in INSULTS.values()]
    rows = np.bincount(sample.feature, minlength=BUCKETS)
    bad = np.bincount(sample.feature, weights=toxic[sample.row], minlength=BUCKETS)
    # So many toxic documents share a stem that chance would not yield one such stem.
    sure = bad * -np.log(max(toxic.mean(), 1e-9)) > np.log(np.count_nonzero(rows) + 1)
    stems = np.flatnonzero(sure & (bad > 0.95 * rows))
    stems = stems[np.argsort(-bad[stems], kind="stable")]
    lexicons += [stems[i::LEARNED_VOTERS] for i in range(LEARNED_VOTERS)]
    out = np.zeros((len(sample), len(lexicons)), np.int64)
    for i, lexicon in enumerate(lexicons):
        out[sample.row[np.isin(sample.feature, lexicon)], i] = 1
    return out[:, out.any(axis=0)]


def label_model(seen: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability that each document is toxic, from the votes alone.

    Each voter depends on the truth and on one other voter, the one that it
    agrees with most when the truth is given (the tree of greatest conditional
    mutual information). Truth, accuracies and tree are estimated in turn. A
    voter that stays silent abstains; only the silence of all is evidence. The
    first guess, that any vote means toxic, keeps half of the weight in every
    round; else the classes could drift to many votes against few. ``prior`` is
    the share of toxic documents.
    """
    n, voters = seen.shape
    if not voters:
        return np.full(n, prior)
    first = chance = np.where(seen.any(axis=1), 0.9, prior / 4)
    for _ in range(rounds):
        belief = (first + chance) / 2
        truth = np.stack((1 - belief, belief))
        base = np.array([1 - prior, prior])
        share = (truth.sum(axis=1) + base) / (n + 1)
        one = (truth @ seen + 0.5 * share[:, None]) / (truth.sum(axis=1) + share)[:, None]
        both = np.stack([(seen * t[:, None]).T @ seen for t in truth])
        weight = truth.sum(axis=1)[:, None, None] + 1
        p11 = (both + one[:, :, None] * one[:, None, :]) / weight
        information = np.zeros((voters, voters))
        for a in (0, 1):
            for b in (0, 1):
                pa_, pb = (one if a else 1 - one)[:, :, None], (one if b else 1 - one)[:, None, :]
                joint = {(1, 1): p11, (1, 0): one[:, :, None] - p11, (0, 1): one[:, None, :] - p11,
                         (0, 0): 1 - one[:, :, None] - one[:, None, :] + p11}[a, b]
                joint = np.clip(joint, 1e-9, 1)
                information += (share[:, None, None] * joint * np.log(joint / np.clip(pa_ * pb, 1e-9, 1))).sum(axis=0)
        parent = _tree(information)
        silent = ~seen.any(axis=1)
        log = np.stack([np.log(share[y]) + silent * np.log((truth[y] @ silent + share[y]) / (truth[y].sum() + 1))
                        for y in (0, 1)])
        for v, p in enumerate(parent):
            for y in (0, 1):
                if p < 0:
                    said = np.full(n, one[y, v])
                else:
                    given = [(truth[y] @ (seen[:, v] * (seen[:, p] == s)) + one[y, v]) /
                             (truth[y] @ (seen[:, p] == s) + 1) for s in (0, 1)]
                    said = np.where(seen[:, p] == 1, given[1], given[0])
                log[y] += np.where(seen[:, v] == 1, np.log(np.clip(said, 1e-9, 1)), 0)
        chance = sigmoid(log[1] - log[0])
    return chance


def _tree(weight: np.ndarray) -> list[int]:
    """Parent of each node in the maximum spanning tree from node 0."""
    parent, best, done = [-1] * len(weight), weight[0].copy(), {0}
    link = np.zeros(len(weight), int)
    while len(done) < len(weight):
        v = max((i for i in range(len(weight)) if i not in done), key=lambda i: best[i])
        parent[v] = int(link[v])
        done.add(v)
        closer = weight[v] > best
        best[closer], link[closer] = weight[v][closer], v
    return parent


def fit(sample: Counts, toxic: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, weights, intercept) of a logistic classifier."""
    if not len(toxic):
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    target = label_model(votes(sample, toxic), float(toxic.mean()))
    chosen = associated(sample, target, FEATURES)
    place = columns(chosen)[sample.feature].astype(np.int64)
    row, col = sample.row[place >= 0], place[place >= 0]

    def gradient(x: np.ndarray) -> np.ndarray:
        error = sigmoid(np.bincount(row, weights=x[col], minlength=len(target)) + x[-1]) - target
        return np.append(np.bincount(col, weights=error[row], minlength=len(chosen)) / len(target)
                         + penalty * x[:-1], error.mean())

    x = descend(gradient, np.zeros(len(chosen) + 1))
    return chosen, x[:-1], float(x[-1])


def score_toxicity(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """doc_id and score, the probability of being toxic, for every row.

    ``rated`` has doc_id and label (1 toxic, 0 not); at most 8000 of them are
    used. Only the text decides a score. A null or empty text gets the score of
    a text without any telling word; without rated documents all score 0.5.
    """
    features, weights, intercept = fit(*labelled_sample(docs, rated))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [sigmoid(np.bincount(c.row, weights=weights[c.feature], minlength=len(c)) + intercept)
                  for c in counts(batch.column("text"), features)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
            ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), step,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
