"""The tree of shared conversation beginnings.

A node stands for a distinct sequence of first turns; every conversation that
starts with it is a member.  Most nodes deep in the tree have one member only.
A count-min sketch over digests of all beginnings finds them: where it counts
one, there is one.  Such a node, and all below it, is described where its
conversation lies; only beginnings that may be shared are shuffled and grouped.

Two facts keep the sums over subtrees to plain grouping.  The smallest member
of a node is also the smallest of each node below it on its own path, so every
conversation *owns* one unbroken stretch of nodes down to its end (or none).
And a node's tokens are saved once for each member that does not own it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphtables.operators.iteration import delete_path, save_table

DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)
BLOCK_BITS = 16  # cells of the sketch that are merged together


def _turn_digest(role: Column, text: Column) -> Column:
    """Different roles or texts give different inputs to the hash: the role's length leads."""
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.unhex(F.sha2(whole, 256)), 1, DIGEST_BYTES)


def beginnings(turns: DataFrame, ids: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation and number of first turns, 0 included: ``conv_id,
    depth, node, parent`` (digests), ``before`` and ``words`` (of the turns before
    the last one, and of it) and ``last`` (the whole conversation)."""
    role_, text_ = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.lit(1).alias("kind"), F.col(turn).alias("turn"),
                        _turn_digest(role_, text_).alias("digest"),
                        F.regexp_count(text_, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    known = turns.select(F.col(conv_id).alias("conv_id"))
    if ids is not None:
        known = known.unionByName(ids.select(F.col(conv_id).alias("conv_id")))
    starts = known.distinct().withColumn("kind", F.lit(0))
    rows = rows.unionByName(starts, allowMissingColumns=True).where(F.col("conv_id").isNotNull())
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "digest")
    fields = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("before", pa.int64()), ("words", pa.int64()), ("last", pa.bool_())])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row waits until it is known whether another turn follows
        for batch in batches:
            out = []
            for conv, kind, digest, words in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 3))):
                if held:
                    out.append((*held, kind == 0))
                if kind == 0:
                    held = (conv, 0, ROOT, ROOT, 0, 0)
                else:
                    _, depth, node, _, before, own = held
                    longer = hashlib.blake2b(node + digest, digest_size=DIGEST_BYTES).digest()
                    held = (conv, depth + 1, longer, node, before + own, words)
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), fields.types)], schema=fields)
        if held:
            yield pa.record_batch([pa.array([c], t) for c, t in zip((*held, True), fields.types)], schema=fields)

    schema = "conv_id long, depth long, node binary, parent binary, before long, words long, last boolean"
    return ordered.select("conv_id", "kind", "digest", "words").mapInArrow(chain, schema)


def _cells(digests: pa.Array, cells: int) -> np.ndarray:
    """The cell of each digest in both rows of the sketch."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2).T % np.uint64(cells)


def crowded_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The count-min sketch of all ``node`` digests, reduced to one bit for each
    cell: whether two or more were counted there.  ``2 * cells / 8`` bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, places = [], []
            for row, found in enumerate(_cells(batch.column(0), cells) if len(batch) else ()):
                cell, n = np.unique(found, return_counts=True)
                cell = np.sort(np.r_[cell, cell[n > 1]])  # two mean "two or more"
                block = (cell >> np.uint64(BLOCK_BITS)).astype(np.int64) + row * (cells >> BLOCK_BITS)
                cuts = np.flatnonzero(np.diff(block)) + 1
                blocks += block[np.r_[0, cuts]].tolist()
                places += [p.astype("<u2").tobytes() for p in np.split(cell & np.uint64((1 << BLOCK_BITS) - 1), cuts)]
            yield pa.record_batch([pa.array(blocks, pa.int64()), pa.array(places, pa.binary())], names=["block", "places"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        places = np.frombuffer(b"".join(group["places"]), "<u2")
        crowded = np.bincount(places, minlength=1 << BLOCK_BITS) > 1
        return pd.DataFrame({"block": group["block"][:1], "crowded": [np.packbits(crowded).tobytes()]})

    counted = prefixes.select("node").mapInArrow(count, "block long, places binary")
    bits = np.zeros((2 * cells >> BLOCK_BITS, (1 << BLOCK_BITS) // 8), np.uint8)
    for r in counted.groupBy("block").applyInPandas(merge, "block long, crowded binary").toLocalIterator():
        bits[r["block"]] = np.frombuffer(r["crowded"], np.uint8)
    return bits.reshape(2, -1)


def screened(prefixes: DataFrame, cells: int) -> DataFrame:
    """``prefixes`` with ``shared`` and ``parent_shared``: false proves that the
    node, or its parent, has one member only."""
    bits = prefixes.sparkSession.sparkContext.broadcast(crowded_cells(prefixes.where("depth > 0"), cells))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = np.asarray(batch.column("depth"))
            for name, root in (("node", 0), ("parent", 1)):
                flag = top <= root
                if len(batch):
                    row = _cells(batch.column(name), cells).astype(np.int64)
                    hit = [(b[r >> 3] >> (7 - (r & 7)).astype(np.uint8)) & 1 for b, r in zip(bits.value, row)]
                    flag = flag | (hit[0] & hit[1]).astype(bool)
                batch = batch.append_column("shared" if root == 0 else "parent_shared", pa.array(flag))
            yield batch

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema.fields)
    return prefixes.mapInArrow(look, f"{fields}, shared boolean, parent_shared boolean")


def _ends(rows: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids, ascending, of the conversations
    that end there.  The ids stream through; none are gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, None
        for batch in batches:
            done = []
            for at, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at == node:
                    ids.update(b",%d" % conv)
                    continue
                if ids:
                    done.append((node, ids.hexdigest()))
                node, ids = at, hashlib.sha256(b"%d" % conv)
            yield pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())],
                                  names=["node", "ends_sha256"])
        if ids:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([ids.hexdigest()])], names=["node", "ends_sha256"])

    ordered = rows.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", cells: int = 1 << 24) -> DataFrame:
    """One row per node of the tree of conversation beginnings.

    ``conv_id`` is the smallest member, ``depth`` the number of turns (0 for the
    root, with which all conversations start), ``parent_conv_id`` the parent's
    ``conv_id`` (null for the root), ``n_convs`` the members, ``n_children`` the
    children and ``n_leaves`` the childless nodes in the node's subtree.
    ``saved_tokens`` sums, over the subtree, the words of a node's last turn for
    each member but one: what need not be processed again.  ``ends_sha256`` is the
    SHA-256 of the comma-joined ids of the members that have no further turn.

    Turns are ordered by ``turn``, null first; those that tie by a hash of role and
    text.  Null roles and texts count as empty.  ``conv_id`` is a whole number; turns
    without one are left out.  ``ids`` may name further conversations, which have
    no turns if ``turns`` has none of theirs.  Repeated turns count as further
    turns, other columns are ignored, and an empty table gives no rows.

    ``cells`` (a power of two, 65,536 at least) is the width of the sketch.  Too few
    for the number of turns only mean that more beginnings are shuffled.
    """
    prefixes, written = save_table(beginnings(turns, ids, conv_id, turn, role, text), "conversation-beginnings")
    rows, _ = save_table(screened(prefixes, cells), "screened-beginnings")
    delete_path(turns.sparkSession, written)

    grouped = rows.where("shared AND parent_shared")
    tops = rows.where("NOT shared AND parent_shared")  # of the parts with a single member
    nodes = grouped.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                        *[F.min(c).alias(c) for c in ("depth", "parent", "before")])
    heads = nodes.select("node", "parent", "depth").unionByName(tops.select("node", "parent", "depth"))
    children = heads.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes, _ = save_table(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "shared-beginnings")

    # Where each conversation's own stretch of nodes starts (past its end if it has none),
    # the words before that, and whether the stretch ends in a leaf.
    stretch = [nodes.select("conv_id", F.struct("depth", "before").alias("own"), (F.col("n_children") == 0).alias("leaf")),
               tops.select("conv_id", F.struct("depth", "before").alias("own"), F.lit(True).alias("leaf")),
               grouped.where("last").select("conv_id", F.struct((F.col("depth") + 1).alias("depth"), (F.col("before") + F.col("words"))
                                                                .alias("before")).alias("own"), F.lit(False).alias("leaf"))]
    owners = stretch[0].unionByName(stretch[1]).unionByName(stretch[2]).groupBy("conv_id").agg(
        F.min("own").alias("own"), F.max("leaf").alias("leaf"))
    saved = F.when(F.col("depth") < F.col("own.depth"), F.col("own.before") - F.col("before")).otherwise(0)
    sums = grouped.select("conv_id", "node", "depth", "before").join(owners, "conv_id").groupBy("node").agg(
        F.sum(saved).alias("saved_tokens"), F.count_if("leaf").alias("n_leaves"))

    nothing = F.sha2(F.lit("").cast("binary"), 256)
    described = (nodes.join(sums, "node").join(_ends(grouped.where("last")), "node", "left")
                 .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)))
    alone = {"n_convs": F.lit(1).cast("long"), "n_children": F.when(F.col("last"), 0).otherwise(1).cast("long"),
             "n_leaves": F.lit(1).cast("long"), "saved_tokens": F.lit(0).cast("long"),
             "ends_sha256": F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing)}
    columns = ["conv_id", "depth", "parent_conv_id", *alone]
    linked = _with_parents(described.select("node", "parent", "conv_id", "depth", *alone)
                           .unionByName(tops.withColumns(alone).select("node", "parent", "conv_id", "depth", *alone)), nodes)
    tails = rows.where("NOT parent_shared").withColumns(alone).withColumn("parent_conv_id", F.col("conv_id"))
    return linked.select(*columns).unionByName(tails.select(*columns))


def _with_parents(heads: DataFrame, nodes: DataFrame) -> DataFrame:
    """``heads`` with the smallest member of each one's parent.  Parents with more
    than a thousandth of all children (so fewer than a thousand) are broadcast;
    their children then meet the other parents under their own digest, evenly."""
    total = nodes.agg(F.sum("n_children")).first()[0] or 0
    parents = nodes.select(F.col("node").alias("key"), F.col("conv_id").alias("parent_conv"))
    popular = nodes.where(F.col("n_children") > total / 1000).select(
        F.col("node").alias("parent"), F.col("conv_id").alias("popular_conv"))
    keyed = heads.join(F.broadcast(popular), "parent", "left").withColumn(
        "key", F.when(F.col("popular_conv").isNull(), F.col("parent")).otherwise(F.col("node")))
    parent = F.coalesce("popular_conv", "parent_conv", "conv_id")
    return keyed.join(parents, "key", "left").withColumn("parent_conv_id", F.when(F.col("depth") > 0, parent))
