"""Remove passages that occur more than once in a corpus.

Every byte covered by a string of a given length (200 bytes) that also starts
somewhere else is removed.  Texts are parsed into phrases that end where a
rolling hash triggers (prefix-free parsing), so equal passages have equal
phrases wherever they stand:

1. A string that holds a whole phrase that occurs once cannot be repeated.
   That rules out nearly all text that is not repeated.
2. What is left, in stretches, is cut at the triggers into blocks.  A block whose text,
   with the string length after it, occurs again is repeated as a whole.
3. Only the other blocks, mostly the ends of repeated passages, are compared
   string by string, with each other and with one copy of the repeated blocks
   that go on in the same way.

Each comparison brings equal hashes together with one shuffle of short rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.llm.textarrays import Hasher, byte_slices, owners
from graphtables.operators.iteration import delete_path, save_table

#: Bytes of a trigger, and the mean distance between triggers.
GRAM, MEAN_PHRASE = 8, 28
#: Bytes after a block that equal strings have in common.
AHEAD = 24
#: Texts that are cut at a time.
CUT_ROWS = 1000


def triggers(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, hasher: Hasher) -> np.ndarray:
    """Where phrases start: the places whose next bytes hash to a small value."""
    at = np.arange(max(0, len(data) - GRAM + 1))
    at = at[hasher.spans(sums, at, at + GRAM) < np.uint64((1 << 64) // MEAN_PHRASE)]
    return at[at + GRAM <= offsets[owners(offsets, at) + 1]]


def phrases(data: np.ndarray, offsets: np.ndarray, hasher: Hasher, least: int):
    """``text, start, end, hash`` of the phrases of texts of ``least`` bytes or more."""
    sums = hasher.sums(data)
    at = triggers(data, offsets, sums, hasher)
    text = owners(offsets, at)
    whole = np.flatnonzero((text[1:] == text[:-1]) & (np.diff(offsets)[text[1:]] >= least))
    start, end = at[whole], at[whole + 1] + GRAM
    return text[whole], start, end, hasher.spans(sums, start, end).view(np.int64)


def ranked(rows: DataFrame, only_repeated: bool) -> DataFrame:
    """``rows`` with ``rank``: 0 where the row's ``hash`` occurs once, else 1 for
    one row of that hash and 2 for all others.  Rows are read in order, and
    no more than one is held back."""
    names = rows.columns

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns)]
            h = columns[names.index("hash")]
            if not len(h):
                continue
            again = np.zeros(len(h), bool)
            again[1:] = h[1:] == h[:-1]
            first = np.append(again[1:], False) & ~again
            if known is not None:
                more = h == known
                again, first = again | more, first & ~more
            place = np.where(again, 2, first.astype(np.int64))
            held, known = ([c[-1:] for c in columns], None) if place[-1] == 0 else (None, h[-1])
            last = len(h) - (held is not None)
            keep = np.flatnonzero(place[:last] > 0) if only_repeated else np.arange(last)
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in [*columns, place]], [*names, "rank"])
        if held is not None and not only_repeated:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*held, np.zeros(1, np.int64)]], [*names, "rank"])

    return (rows.repartition("hash").sortWithinPartitions("hash")
            .mapInArrow(rank, ", ".join(f"{c} long" for c in [*names, "rank"])))


def _parse(docs: DataFrame, length: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 1):
                text, start, _, hashed = phrases(data, offsets, hasher, length)
                keys = batch.column(0)[rows.start:rows.stop].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(hashed), pa.array(keys[text]), pa.array(start - offsets[text])],
                                                 ["hash", "key", "start"])

    return docs.select("key", "text").mapInArrow(parse, "hash long, key long, start long")


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """``key, at, body``: what may be repeated in each text, given the starts of
    its repeated phrases (``starts``)."""
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 1):
                text, start, end, _ = phrases(data, offsets, hasher, length)
                lists = batch.column(2)[rows.start:rows.stop]
                known = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy()) + lists.flatten().to_numpy()
                once = ~np.isin(start, known) & (end - start <= length)
                change = np.zeros(len(data) + 2, np.int32)
                np.add.at(change, np.maximum(end[once] - length, offsets[text[once]]), 1)
                np.add.at(change, start[once] + 1, -1)
                possible = np.cumsum(change)[:len(data) + 1] == 0
                tail = np.zeros(len(data) + 2, np.int32)  # strings must end within their text
                np.add.at(tail, np.maximum(offsets[1:] - length + 1, offsets[:-1]), 1)
                np.add.at(tail, offsets[1:], -1)
                possible &= np.cumsum(tail)[:len(data) + 1] == 0
                possible[-1] = False
                edge = np.diff(possible.astype(np.int8), prepend=0)
                edge[offsets[1:-1][possible[offsets[1:-1]] & (edge[offsets[1:-1]] == 0)]] = 1
                first = np.flatnonzero(edge == 1)
                last = np.flatnonzero(possible & ~np.append(possible[1:] & (edge[1:] == 0), False))
                owner = owners(offsets, first)
                keys = batch.column(0)[rows.start:rows.stop].to_numpy()
                bodies = [data[a:b + length].tobytes() for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(keys[owner]), pa.array(first - offsets[owner]), pa.array(bodies, pa.binary())],
                                                 ["key", "at", "body"])

    return docs.select("key", "text", "starts").mapInArrow(stretches, "key long, at long, body binary")


def _blocks(stretches: DataFrame, length: int) -> DataFrame:
    """``hash, stretch, first, last, ahead, reach``: blocks of string starts, the
    bytes at the next trigger and how far that is from the first start."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 1):
                if not len(data):
                    continue
                sums = hasher.sums(data)
                ends = offsets[1:] - length + 1  # starts of strings lie before these
                at = triggers(data, offsets, sums, hasher)
                text = owners(offsets, at)
                cuts = np.unique(np.concatenate([offsets[:-1], at[at < ends[text]] + 1]))
                cuts = cuts[cuts < ends[owners(offsets, cuts)]]
                text = owners(offsets, cuts)
                after = np.minimum(np.append(cuts[1:], len(data)), ends[text])
                hashed = hasher.spans(sums, cuts, after + length - 1).view(np.int64)
                mark = np.append(at, len(data))[np.searchsorted(at, after - 1)]
                ahead = hasher.spans(sums, mark, np.minimum(mark + AHEAD, len(data))).view(np.int64)
                keys = batch.column(0)[rows.start:rows.stop].to_numpy()[text]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    hashed, keys, cuts - offsets[text], after - offsets[text], ahead, mark - cuts)],
                    ["hash", "stretch", "first", "last", "ahead", "reach"])

    return stretches.select("stretch", "body").mapInArrow(blocks, "hash long, stretch long, first long, last long, ahead long, reach long")


def _strings(stretches: DataFrame, length: int) -> DataFrame:
    """``hash, stretch, first`` of every string that starts in one of the listed blocks."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 1):
                sums = hasher.sums(data)
                blocks = batch.column(2)[rows.start:rows.stop]
                text = np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy())
                first, last = (blocks.flatten().field(i).to_numpy() for i in (0, 1))
                size = last - first
                owner = np.repeat(text, size)
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
                start = at + offsets[owner]
                hashed = hasher.spans(sums, start, start + length).view(np.int64)
                keys = batch.column(0)[rows.start:rows.stop].to_numpy()[owner]
                yield pa.RecordBatch.from_arrays([pa.array(hashed), pa.array(keys), pa.array(at)], ["hash", "stretch", "first"])

    return stretches.select("stretch", "body", "blocks").mapInArrow(strings, "hash long, stretch long, first long")


def merged(runs: DataFrame, by: str = "key") -> DataFrame:
    """``by, first, last``: the runs of each text or stretch, joined where they overlap or touch.
    Rows are read in order, and no more than one run is held back."""
    names = [by, "first", "last"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            key, first, last = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns))
            if not len(key):
                continue
            # Each text gets a range of its own, so one running maximum serves them all.
            base = np.cumsum(np.append(False, key[1:] != key[:-1])) << 32
            reach = np.maximum.accumulate(last + base)
            begin = np.flatnonzero(np.append(True, (first + base)[1:] > reach[:-1]))
            end = np.append(begin[1:], len(key)) - 1
            found = [key[begin], first[begin], reach[end] - base[end]]
            held = [c[-1:] for c in found]
            yield pa.RecordBatch.from_arrays([pa.array(c[:-1]) for c in found], names)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names)

    return (runs.select(*names).repartition(by).sortWithinPartitions(by, "first")
            .mapInArrow(merge, f"{by} long, first long, last long"))


def remove_repeated_text(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``.

    ``removed`` lists the removed runs as ``first, last`` (bytes from 0, last
    exclusive) and ``kept`` holds the other bytes, joined.  Strings never reach
    from one text into the next.  A null text is empty; texts shorter than
    ``length`` stay whole; of repeated rows of that length nothing is left.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    repeated = ranked(_parse(docs, length), True).groupBy("key").agg(F.collect_set("start").alias("starts"))  # one text's
    found = _stretches(docs.where(F.octet_length("text") >= length).join(repeated, "key", "left"), length)
    stretches, stretches_at = save_table(found.withColumn("stretch", F.monotonically_increasing_id()), "stretches")

    blocks, blocks_at = save_table(ranked(_blocks(stretches, length), False), "blocks")
    # equal strings hold equal bytes at their first trigger, if it comes soon enough
    short = F.col("reach") <= length - AHEAD
    single = (F.col("rank") == 0) | ~short
    ahead = blocks.where(single).select("ahead").distinct()
    compared = blocks.where(single).unionByName(blocks.where((F.col("rank") == 1) & short).join(ahead, "ahead", "left_semi").select(*blocks.columns))
    compared = compared.groupBy("stretch").agg(F.collect_list(F.struct("first", "last")).alias("blocks"))  # one stretch's
    strings = ranked(_strings(stretches.join(compared, "stretch"), length), True)

    starts = (blocks.where("rank > 0").select("stretch", "first", "last")
              .unionByName(strings.select("stretch", "first", (F.col("first") + 1).alias("last"))))
    # Joined within stretches first, so that few rows go on to the texts.
    runs = (merged(starts.withColumn("last", F.col("last") + length - 1), "stretch").join(stretches.select("stretch", "key", "at"), "stretch")
            .select("key", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last")))
    runs = merged(runs).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))  # one text's
    runs, _ = save_table(runs, "repeated-runs")
    for place in (stretches_at, blocks_at):
        delete_path(docs.sparkSession, place)
    return _cut(docs.join(runs, "key", "left").select("doc_id", "text", "runs"))


def _cut(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, CUT_ROWS) for b in batches for i in range(0, b.num_rows, CUT_ROWS)):
            removed, kept, sizes = [], [], []
            for body, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                body, runs = body.encode(), sorted((r["first"], r["last"]) for r in runs or [])
                edges = [0, *[x for run in runs for x in run], len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"first": a, "last": b} for a, b in runs])
                sizes.append(len(body))
            run = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, run), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "removed", "kept"])

    return docs.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
                                "removed array<struct<first:long,last:long>>, kept binary")
