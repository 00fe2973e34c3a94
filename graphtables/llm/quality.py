"""Grade documents with an ordinal cumulative-link regression.

Ratings are ordered grades 0, 1, ..., K-1.  One weight vector over hashed text
features is shared by all grades; ordered thresholds cut its score into
grades: ``P(grade > k) = sigmoid(score - threshold_k)``.  So a rating of any
grade teaches the same weights, and a tail probability is a selection rule.

Features are means over the text, so its length does not matter: hashed words,
trigrams of character classes (which tell prose from symbols, capitals and
tables), and how often a word repeats the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.llm.sampling import labelled_sample
from graphtables.llm.textarrays import Hasher, byte_slices, lower_ascii, words

WORD_BITS = 15
CLASSES = 40


def character_classes() -> np.ndarray:
    """Byte -> class: letters by case, digits, blanks, line ends, each mark by itself."""
    table = np.zeros(256, np.int32)
    table[128:] = table[97:123] = 1
    table[65:91], table[48:58], table[32], table[10] = 2, 3, 4, 5
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[marks] = 6 + np.arange(len(marks))
    return table


N_FEATURES = (1 << WORD_BITS) + CLASSES ** 3 + 1


def features(data: np.ndarray, offsets: np.ndarray, hasher: Hasher, classes: np.ndarray):
    """``text, feature, value`` triples; the values of each block of features
    are its occurrences divided by the block's size in the text."""
    n = len(offsets) - 1
    starts, ends, text = words(data, offsets)
    hashed = hasher.spans(hasher.sums(lower_ascii(data)), starts, ends)
    per_text = np.maximum(np.bincount(text, minlength=n), 1)
    yield text, (hashed >> np.uint64(64 - WORD_BITS)).astype(np.int32), 1 / per_text[text]
    again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (text[1:] == text[:-1]))
    yield text[again], np.full(len(again), N_FEATURES - 1, np.int32), 1 / per_text[text[again]]
    del starts, ends, text, hashed, again
    kind = classes[data]
    shape = (kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:]
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(n, dtype=np.int32), lengths)
    inside = owner[:-2] == owner[2:]
    owner = owner[:-2][inside]
    yield owner, shape[inside] + np.int32(1 << WORD_BITS), (1 / np.maximum(lengths - 2, 1))[owner]


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for every score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_ordinal(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, grades: int,
                steps: int = 200, rate: float = 0.3, penalty: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows at once.

    Thresholds are a first value plus positive gaps, which keeps their order.
    """
    n = len(grade)
    above = (grade[:, None] > np.arange(grades - 1)[None, :]).astype(float)
    share = np.clip(above.mean(0), 0.01, 0.99)
    theta = np.log((1 - share) / share)
    gaps = np.log(np.maximum(np.diff(theta), 0.1))
    params = np.concatenate([np.zeros(N_FEATURES), theta[:1], gaps])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        w = params[:N_FEATURES]
        gap = np.exp(params[N_FEATURES + 1:])
        theta = params[N_FEATURES] + np.concatenate([[0], np.cumsum(gap)])
        score = np.bincount(row, value * w[feature], minlength=n)
        # P(grade = k) is the difference of two tails; its log-likelihood has these derivatives
        tail = 1 / (1 + np.exp(np.clip(theta[None, :] - score[:, None], -50, 50)))
        upper = np.concatenate([np.ones((n, 1)), tail], 1)[np.arange(n), grade]
        lower = np.concatenate([tail, np.zeros((n, 1))], 1)[np.arange(n), grade]
        by_score = (1 - upper - lower) / n
        slope = tail * (1 - tail) / np.maximum(upper - lower, 1e-9)[:, None] / n
        by_theta = np.zeros(grades - 1)
        inner, outer = grade > 0, grade < grades - 1
        np.add.at(by_theta, grade[inner] - 1, -slope[inner, grade[inner] - 1])
        np.add.at(by_theta, grade[outer], slope[outer, grade[outer]])
        up = np.cumsum(by_theta[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(feature, value * by_score[row], minlength=N_FEATURES) - penalty * w, up[:1], up[1:] * gap])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        params = params + rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    gap = np.exp(params[N_FEATURES + 1:])
    return OrdinalModel(params[:N_FEATURES], params[N_FEATURES] + np.concatenate([[0], np.cumsum(gap)]))


def train_grader(docs: DataFrame, ratings: DataFrame, grades: int, doc_id: str = "doc_id", text: str = "text",
                 grade: str = "grade", max_rows: int = 6000) -> OrdinalModel:
    """Fit the model on a sample of at most ``max_rows`` rated documents.

    Their features are worked out by the executors; the sample's bound keeps
    what reaches Spark's driver small.  Without any rating every grade is
    equally likely.
    """
    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, classes = Hasher(), character_classes()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 0):
                parts = [np.concatenate(x) for x in zip(*features(data, offsets, hasher, classes))]
                key, place = np.unique(parts[0].astype(np.int64) * N_FEATURES + parts[1], return_inverse=True)
                value = np.bincount(place, parts[2], minlength=len(key))
                cuts = np.searchsorted(key, np.arange(len(offsets)) * N_FEATURES).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(1)[rows.start:rows.stop], pa.ListArray.from_arrays(cuts, pa.array((key % N_FEATURES).astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(value.astype(np.float32)))], ["grade", "features", "value"])

    sample = labelled_sample(docs, ratings, [grade], max_rows, doc_id, text)
    sample = sample.select("text", F.col(grade).cast("int").alias("grade"))
    found = sample.mapInArrow(sparse, "grade int, features array<int>, value array<float>").toArrow().combine_chunks()
    if not found.num_rows:
        return OrdinalModel(np.zeros(N_FEATURES), np.log(np.arange(1, grades) / np.arange(grades - 1, 0, -1)))
    lists = found.column("features").combine_chunks()
    row = np.repeat(np.arange(found.num_rows), lists.value_lengths().to_numpy())
    model = fit_ordinal(row, lists.flatten().to_numpy(), found.column("value").combine_chunks().flatten().to_numpy(),
                        np.clip(found.column("grade").to_numpy(), 0, grades - 1), grades)
    del found, lists
    pa.default_memory_pool().release_unused()  # else the sample's memory stays taken
    return model


def grade_documents(docs: DataFrame, model: OrdinalModel, text: str = "text", least_grade: int = 1) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, the chance of
    at least ``least_grade``.

    A text without words (null or empty too) gets 0 for both.  Columns of these
    names are replaced; repeated rows get equal values.
    """
    names = [c for c in docs.columns if c.lower() not in ("expected_grade", "tail_probability")]
    docs = docs.select(*[F.col(f"`{c}`") for c in names])
    place = names.index(text)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, classes = Hasher(), character_classes()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, place):
                score, filled = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, bool)
                for block, (owner, feature, value) in enumerate(features(data, offsets, hasher, classes)):
                    score += np.bincount(owner, value * model.weights[feature], minlength=len(score))
                    if block == 0:
                        filled[owner] = True
                tails = model.tails(score) * filled[:, None]
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(tails.sum(1)), pa.array(tails[:, least_grade - 1])],
                    [*part.schema.names, "expected_grade", "tail_probability"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(grade, f"{fields}, expected_grade double, tail_probability double")
