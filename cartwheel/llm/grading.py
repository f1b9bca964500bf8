"""Expected grade of every document by ordinal regression on rated ones.

One weight per feature places a text on a line, and ordered thresholds cut that
line into grades: P(grade <= k) = sigmoid(threshold k - place). Because all
grades share the weights, few ratings of a grade are enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cartwheel.llm.features import Counts, associated, columns, counts, descend, labelled_sample, sigmoid
from cartwheel.llm.text import map_batches

FEATURES = 4096


@dataclass
class GradeModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: Counts) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of texts counted by ``features``."""
        place = np.bincount(texts.row, weights=texts.share() * self.weights[texts.feature], minlength=len(texts))
        return sigmoid(place[:, None] - self.thresholds[None, :])


def fit(sample: Counts, grades: np.ndarray, penalty: float = 1e-4) -> GradeModel:
    """Maximum likelihood with an L2 ``penalty``. Grades run from 0; without
    ratings there are no thresholds, and with one grade all texts get it."""
    top = int(grades.max()) if len(grades) else 0
    if not top:
        return GradeModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    # For each threshold by itself: a middle grade's words don't go with the mean grade.
    chosen = np.unique(np.concatenate([associated(sample, (grades >= k).astype(np.float64), FEATURES // top)
                                       for k in range(1, top + 1)]))
    place = columns(chosen)[sample.feature].astype(np.int64)
    row, col = sample.row[place >= 0], place[place >= 0]
    value = sample.share()[place >= 0]
    n = len(chosen)
    below = np.array([(np.sum(grades <= k) + 0.5) / (len(grades) + 1) for k in range(top)])

    def cuts(x: np.ndarray) -> np.ndarray:
        return x[n] + np.concatenate(([0.0], np.cumsum(np.exp(x[n + 1:]))))

    def gradient(x: np.ndarray) -> np.ndarray:
        eta = np.bincount(row, weights=value * x[col], minlength=len(grades))
        edge = np.concatenate(([-40.0], cuts(x), [40.0]))
        high, low = sigmoid(edge[grades + 1] - eta), sigmoid(edge[grades] - eta)
        high[grades == top], low[grades == 0] = 1, 0
        p = np.maximum(high - low, 1e-9)
        per_cut = np.bincount(grades, weights=-high * (1 - high) / p, minlength=top + 1)[:top] + \
            np.bincount(grades, weights=low * (1 - low) / p, minlength=top + 1)[1:]
        steps = np.cumsum(per_cut[::-1])[::-1]
        out = np.concatenate((np.bincount(col, weights=value * (1 - high - low)[row], minlength=n),
                              steps[:1], steps[1:] * np.exp(x[n + 1:]))) / len(grades)
        out[:n] += penalty * x[:n]
        return out

    odds = np.log(below / (1 - below))
    gaps = np.log(np.maximum(np.diff(odds), 0.05))
    x = descend(gradient, np.concatenate((np.zeros(n), odds[:1], gaps)))
    return GradeModel(chosen, x[:n], cuts(x))


def grade(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """``docs`` with expected_grade and tails, the probabilities of at least
    grade 1, 2 and so on.

    ``ratings`` has doc_id and label, the grade from 0; the model is fitted on
    at most 8000 of them. Null texts count as empty: they get what a text
    without features gets. Columns of the two new names are replaced.
    """
    model = fit(*labelled_sample(docs, ratings))
    plain = docs.drop("expected_grade", "tails")

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        tails = [model.tails(c) for c in counts(batch.column("text"), model.features)]
        tails = np.concatenate(tails) if tails else np.zeros((0, len(model.thresholds)))
        ends = np.arange(len(batch) + 1, dtype=np.int32) * tails.shape[1]
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(tails.sum(axis=1)), pa.ListArray.from_arrays(ends, tails.reshape(-1))],
            [*batch.schema.names, "expected_grade", "tails"])

    schema = StructType([*plain.schema.fields]).add("expected_grade", DoubleType()) \
        .add("tails", ArrayType(DoubleType()))
    return map_batches(plain, step, schema)


def select_by_grade(docs: DataFrame, ratings: DataFrame, at_least: int = 1, chance: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that reach grade ``at_least`` with a probability of
    ``chance`` or more, in the columns of ``docs``. Without ratings of that
    grade or a higher one, nothing can be told and every row stays."""
    graded = grade(docs, ratings)
    return graded.where(f"size(tails) < {at_least} OR tails[{at_least - 1}] >= {chance}").select(*docs.columns)
