"""Find benchmark passages in documents by latent semantic retrieval.

Documents are read as overlapping windows of words.  A truncated SVD of TF-IDF
passages gives every word a short vector, so a window's place in the latent
space is a sum over its words; reworded passages stay near their original.
Windows near a benchmark passage by cosine are candidates.  A candidate counts
as a leak when most of the passage's words occur around it in the same order
(longest common subsequence) and so does its end, where the answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.llm.textarrays import Hasher, byte_slices, lower_ascii, words

FEATURE_BITS = 14
DIMENSIONS, SPARE = 128, 16
#: A window is two steps long.
STEP = 32
STEPS = (STEP, 16, 8)  # blocks for items of that many words and more
#: Shorter passages say too little to be told from chance.
LEAST_WORDS = 8


def hashed_words(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, text`` of all words, lower-cased."""
    starts, ends, text = words(data, offsets)
    return hasher.spans(hasher.sums(lower_ascii(data)), starts, ends), text


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _one(text: str, hasher: Hasher) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hashed_words(data, np.array([0, len(data)]), hasher)[0]


def word_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The inverse-frequency weight of each hashed word, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = Hasher(), np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in byte_slices(batch, 0):
                total += np.bincount(_feature(hashed_words(data, offsets, hasher)[0]), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["feature", "n"])

    counts = (docs.select(F.col(text).alias("text")).mapInArrow(count, "feature long, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())  # one row a feature
    n = np.zeros(1 << FEATURE_BITS)
    n[counts.column("feature").to_numpy()] = counts.column("n").to_numpy()
    return np.log((n.sum() + 1) / (n + 1)).astype(np.float32) if n.any() else np.ones(len(n), np.float32)


def latent_words(items: DataFrame, weights: np.ndarray, parts: int = 1, seed: int = 5) -> np.ndarray:
    """A vector for each hashed word: the leading right singular vectors of the
    TF-IDF matrix of benchmark passages, by a randomised range finder.

    The space is spanned by what the benchmark says, so a window of other text
    has little in it that agrees with any one passage.  Each of ``parts`` tasks
    multiplies its passages with a random matrix and back; the sum of these
    products, whose size is fixed, is factorised.  A last row of zeros stands
    for no word.
    """
    shape = (1 << FEATURE_BITS, DIMENSIONS + SPARE)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = Hasher(), np.zeros(shape, np.float32)
        noise = np.random.default_rng(seed).standard_normal(shape, np.float32)
        for batch in batches:
            for _, data, offsets in byte_slices(batch, 0, 1 << 20):
                hashes, owner = hashed_words(data, offsets, hasher)
                if not len(hashes):
                    continue
                feature = _feature(hashes)
                weight = weights[feature]
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                passage = np.unique((owner << 32) + place // (2 * STEP), return_inverse=True)[1]
                rows = np.zeros((passage[-1] + 1, shape[1]), np.float32)
                np.add.at(rows, passage, noise[feature] * weight[:, None])
                rows /= np.bincount(passage, weight ** 2)[:, None] + 1e-6  # passages of unit length
                np.add.at(total, feature, rows[passage] * weight[:, None])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    total = np.zeros(shape, np.float32)
    for row in items.select("text").repartition(parts).mapInArrow(multiply, "total binary").toLocalIterator():
        total += np.frombuffer(row["total"], np.float32).reshape(shape)
    # Words that no passage has add nothing; without their rows the factorisation takes a fraction of the memory.
    used = total.any(axis=1)
    used[:shape[1]] = True
    left, _, _ = np.linalg.svd(total[used], full_matrices=False)
    vectors = np.zeros((shape[0] + 1, DIMENSIONS), np.float32)
    vectors[:-1][used] = left[:, :DIMENSIONS] * weights[used, None]
    return vectors


@dataclass
class Passages:
    """Passages of benchmark items, ready to be searched for."""

    items: list[int] = field(default_factory=list)
    hashes: list[np.ndarray] = field(default_factory=list)

    def add(self, item: int, hashes: np.ndarray) -> None:
        """Cut an item into passages no longer than a window."""
        for part in np.array_split(hashes, max(1, -(-len(hashes) // (2 * STEP)))):
            if len(part) >= LEAST_WORDS:
                self.items.append(item)
                self.hashes.append(part)


def word_masks(hashes: np.ndarray) -> dict[int, int]:
    """For each word, a number whose bits mark where it stands in the passage."""
    masks: dict[int, int] = {}
    for place, word in enumerate(hashes.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def common_subsequence(masks: dict[int, int], length: int, found: list[int]) -> int:
    """Length of the longest common subsequence, all places of the passage at once."""
    rest = full = (1 << length) - 1
    for word in found:
        if word in masks:
            hit = rest & masks[word]
            rest = (rest + hit | rest - hit) & full
    return length - rest.bit_count()


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", cosine: float = 0.6, overlap: float = 0.7, answer_overlap: float = 0.5,
               items_per_pass: int = 20_000) -> DataFrame:
    """``docs`` with a column ``leaks``: an array of ``item_id, overlap``, one
    for each benchmark item found in the text; empty where there is none.

    ``overlap`` is the share of the passage's words found in order.  Items are
    searched ``items_per_pass`` at a time.  Items and texts that are null, empty
    or under 8 words match nothing; repeated items count once; a column
    named ``leaks`` is replaced.
    """
    names = [c for c in docs.columns if c.lower() != "leaks"]
    docs = docs.select(*[F.col(f"`{c}`") for c in names])
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).dropna().distinct()
    passes = max(1, -(-items.count() // items_per_pass))
    weights = word_weights(docs, text)
    kind = "array<struct<item_id:bigint,overlap:double>>"
    marked = docs.withColumn("leaks", F.array().cast(kind))
    for number in range(passes):
        passages, hasher = Passages(), Hasher()
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        for row in part.orderBy("item", "text").collect():
            passages.add(row["item"], _one(row["text"], hasher))
        if passages.items:
            vectors = latent_words(part, weights, 1 + len(passages.items) // 5000)
            marked = _search(marked, names.index(text), passages, vectors, cosine, overlap, answer_overlap)
    return marked


def _search(docs: DataFrame, place: int, passages: Passages, vectors: np.ndarray, cosine: float, overlap: float,
            answer_overlap: float) -> DataFrame:
    queries = np.stack([vectors[_feature(h)].sum(0) for h in passages.hashes])
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    # A window of two blocks is at most about twice as long as the item, so that the item outweighs the rest.
    step = np.array([next((s for s in STEPS if len(h) >= s), STEPS[-1]) for h in passages.hashes])
    searched = [(s, np.flatnonzero(step == s), queries[step == s].T.copy()) for s in STEPS if (step == s).any()]
    masks = [word_masks(h) for h in passages.hashes]
    answers = [word_masks(h[-max(2, len(h) // 4):]) for h in passages.hashes]
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64())]))

    def windows(hashes: np.ndarray, owner: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """``first word, vector`` of each window: a block of ``step`` words and the next."""
        at = np.arange(len(owner)) - np.searchsorted(owner, owner)
        start = np.flatnonzero(at % step == 0)
        blocks = np.full((len(start), step), len(vectors) - 1)
        blocks[np.cumsum(at % step == 0) - 1, at % step] = _feature(hashes)
        ones = np.ones((1, step), np.float32)  # few blocks at a time stay in the processor's cache
        total = np.concatenate([(ones @ vectors[blocks[i:i + 100]])[:, 0] for i in range(0, len(blocks), 100)])
        follows = np.flatnonzero(owner[start[1:]] == owner[start[:-1]])
        both = total.copy()
        both[follows] += total[follows + 1]
        return start, both / np.maximum(np.linalg.norm(both, axis=1, keepdims=True), 1e-9)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, place, 1 << 20):
                hashes, owner = hashed_words(data, offsets, hasher)
                found: dict[int, dict[int, float]] = {}
                for step, items, wanted in searched if len(hashes) else ():
                    start, vector = windows(hashes, owner, step)
                    text_end = np.searchsorted(owner, owner[start], "right")
                    text_start = np.searchsorted(owner, owner[start])
                    many = max(1, (1 << 22) // len(items))
                    for first in range(0, len(start), many):
                        for w, q in zip(*np.nonzero(vector[first:first + many] @ wanted >= cosine)):
                            w, q = w + first, items[q]
                            n = len(passages.hashes[q])
                            around = hashes[max(text_start[w], start[w] - n):min(text_end[w], start[w] + 2 * step + n)].tolist()
                            share = common_subsequence(masks[q], n, around) / n
                            tail = max(2, n // 4)
                            if share >= overlap and common_subsequence(answers[q], tail, around) >= answer_overlap * tail:
                                leaks = found.setdefault(int(owner[start[w]]), {})
                                leaks[passages.items[q]] = max(share, leaks.get(passages.items[q], 0.0))
                part = batch.slice(rows.start, rows.stop - rows.start)
                old = part.column(part.num_columns - 1).to_pylist()
                new = [old[i] + [{"item_id": k, "overlap": v} for k, v in sorted(found.get(i, {}).items())] for i in range(len(old))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(new, leak)], part.schema.names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(search, fields)
