"""Score texts for toxicity with averaged subword embeddings.

Words are cut into character n-grams, each hashed to an embedding; their mean
over the text goes into a linear softmax.  Embeddings and classifier are
trained together, so misspellings and inflections that the sample never showed
still share most of their n-grams with known words.  Frequent n-grams are
weighted down before averaging, or the few telling ones would drown.

The classifier is linear in the mean, so a trained model folds into one number
per n-gram and texts are scored by adding those up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.llm.sampling import labelled_sample
from graphtables.llm.textarrays import Hasher, byte_slices, lower_ascii, owners, words
from graphtables.operators.iteration import delete_path, save_table

BITS = 17
NGRAMS = (4, 5)
SLICE_BYTES = 1 << 20


def subwords(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``position, bucket`` of every whole word and every n-gram.

    An n-gram is ``n`` bytes within a word, where the blank before the word and
    the one after it may count as its first and last byte.
    """
    starts, ends, _ = words(data, offsets)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    sums = hasher.sums(np.where(blank, np.uint8(32), lower_ascii(data)))
    blanks = np.concatenate([[0], np.cumsum(blank, dtype=np.int32)])

    def bucket(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (hasher.spans(sums, a, b) >> np.uint64(64 - BITS)).astype(np.int64)

    yield starts, bucket(starts, ends)
    for n in NGRAMS:
        count = len(data) - n + 1
        if count > 0:
            whole = blanks[n - 1:n - 1 + count] == blanks[1:1 + count]
            for k in range(1, n):  # windows that reach into the next text
                whole[np.clip(offsets[1:-1] - k, 0, count - 1)] &= offsets[1:-1] - k >= count
            at = np.flatnonzero(whole)
            yield at, bucket(at, at + n)


@dataclass
class ToxicityModel:
    """What each n-gram's share of a text adds to the log-odds, and the constant."""

    effect: np.ndarray
    constant: float


def fit_embeddings(row: np.ndarray, bucket: np.ndarray, value: np.ndarray, label: np.ndarray, odds: float = 1.0, size: int = 2,
                   steps: int = 40, rate: float = 0.3, rare: float = 1e-3,
                   decay: float = 1.0, seed: int = 1) -> ToxicityModel:
    """Train embeddings and softmax together by Adam over all rows at once.

    ``row`` must be sorted; ``value`` is an n-gram's share of its text, which
    is damped by ``rare / (rare + its mean share)``.  N-grams of fewer than
    three texts, or of over 30% of them, are left out.  Both classes weigh
    alike in the loss; ``odds`` of label 1 in general go into the constant.
    """
    n, rng = len(label), np.random.default_rng(seed)
    texts = np.bincount(bucket, minlength=1 << BITS)
    telling = ((texts >= 3) & (texts <= 0.3 * n))[bucket]
    if not telling.all():
        row, bucket, value = row[telling], bucket[telling], value[telling]
    if not len(row):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0)
    seen = np.bincount(bucket, minlength=1 << BITS) > 0
    used, column = np.flatnonzero(seen), (np.cumsum(seen, dtype=np.int32) - np.int32(1))[bucket]
    damp = (rare / (rare + np.bincount(column, value) / n)).astype(np.float32)
    value = value * damp[column]
    scale = 1 / np.sqrt(float(value @ value) / n)  # texts get vectors of about unit length
    value *= np.float32(scale)
    by_column = np.argsort(column, kind="stable").astype(np.int32)
    column_starts = np.concatenate([[0], np.cumsum(np.bincount(column))[:-1]])
    sorted_row, sorted_value = row[by_column], value[by_column]
    del by_column, telling, bucket
    row_starts = np.flatnonzero(np.diff(row, prepend=-1))
    present = row[row_starts]
    params = [rng.normal(0, 0.1, (size, len(used))).astype(np.float32),
              rng.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    share = np.clip(np.bincount(label, minlength=2) / n, 1 / (n + 1), 1)
    weight = (0.5 / share)[label][:, None]
    target = np.eye(2)[label]
    for t in range(1, steps + 1):
        params[0] *= 1 - rate * decay
        embedding, linear, constant = params
        mean = np.zeros((n, size), np.float32)
        for k in range(size):
            mean[present, k] = np.add.reduceat(embedding[k][column] * value, row_starts)
        logits = mean @ linear + constant
        likely = np.exp(logits - logits.max(1, keepdims=True))
        error = ((likely / likely.sum(1, keepdims=True) - target) * weight).astype(np.float32)
        back = np.ascontiguousarray((error @ linear.T).T)
        by_embedding = np.stack([np.add.reduceat(b[sorted_row] * sorted_value, column_starts) for b in back])
        gradients = [by_embedding, mean.T @ error, error.sum(0)]
        for k, (gradient, (m, v)) in enumerate(zip(gradients, moments)):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            params[k] = params[k] - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    embedding, linear, constant = params
    effect = np.zeros(1 << BITS, np.float32)
    effect[used] = (linear[:, 1] - linear[:, 0]) @ embedding * damp * scale
    return ToxicityModel(effect, float(constant[1] - constant[0] + np.log(odds)))


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_rows: int = 4000) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` documents labelled 0 or 1, half of each.

    The executors cut their texts into n-grams; the sample's bound keeps what
    reaches Spark's driver small.  Without any label every score is 0.5.
    """
    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 0, SLICE_BYTES):
                parts = [np.concatenate(x) for x in zip(*subwords(data, offsets, hasher))]
                owner = owners(offsets, parts[0])
                key, count = np.unique((owner << BITS) + parts[1], return_counts=True)
                cuts = np.searchsorted(key, np.arange(len(offsets)) << BITS).astype(np.int32)
                value = count / np.bincount(owner, minlength=len(offsets))[key >> BITS]
                yield pa.RecordBatch.from_arrays([
                    batch.column(1)[rows.start:rows.stop], pa.ListArray.from_arrays(cuts, pa.array((key & ((1 << BITS) - 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(value.astype(np.float32)))], ["label", "buckets", "value"])

    clean, toxic = (labelled_sample(docs, labels.where(F.col(label) == x), [label], max_rows // 2, doc_id, text)
                    for x in (0, 1))
    sample = clean.unionByName(toxic).select("text", F.col(label).cast("int").alias("label"))
    counts = labels.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    cut, written = save_table(sample.mapInArrow(shares, "label int, buckets array<int>, value array<float>"), "subword-shares")
    texts = cut.count()
    telling = np.zeros(1 << BITS, bool)  # the others would be left out of the fit anyway
    telling[[r["bucket"] for r in cut.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
             .where(F.col("count").between(3, 0.3 * texts)).collect()]] = True

    def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            keep = telling[lists.flatten().to_numpy()]
            cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            cuts = pa.array(np.concatenate([[0], np.cumsum(keep)])[cuts].astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[
                pa.ListArray.from_arrays(cuts, batch.column(i).flatten().filter(pa.array(keep))) for i in (1, 2)]], batch.schema.names)

    found = cut.mapInArrow(thinned, cut.schema).toArrow().combine_chunks()
    delete_path(docs.sparkSession, written)
    lists = found.column("buckets").combine_chunks()
    if not found.num_rows or not len(lists.flatten()):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0)
    row = np.repeat(np.arange(found.num_rows, dtype=np.int32), lists.value_lengths().to_numpy())
    return fit_embeddings(row, lists.flatten().to_numpy(), found.column("value").combine_chunks().flatten().to_numpy(),
                          found.column("label").to_numpy(), odds=(counts[0] + 1) / (counts[1] + 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: likelier toxic) for every row of ``docs``.

    Whole texts are read.  A null or empty text gets the score of a text
    without any telling n-gram; repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 1, SLICE_BYTES):
                total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
                for at, bucket in subwords(data, offsets, hasher):
                    cuts = np.searchsorted(at, offsets)
                    effect = np.concatenate([[0.0], np.cumsum(model.effect[bucket], dtype=np.float64)])
                    total += effect[cuts[1:]] - effect[cuts[:-1]]
                    count += np.diff(cuts)
                logit = total / np.maximum(count, 1) + model.constant
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start:rows.stop], pa.array(1 / (1 + np.exp(-np.clip(logit, -50, 50))))], ["doc_id", "score"])

    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return ids.mapInArrow(score, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")
