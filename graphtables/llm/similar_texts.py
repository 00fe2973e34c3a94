"""Link near copies: an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their sets of 5-word
shingles reaches a threshold.  The join uses adaptive multi-match prefixes.
All shingles have one global order, frequent ones last.  If two sets are similar, the
first ``n - ceil(threshold * n) + L`` shingles of each (its prefix at level L)
share at least L.  A document's level follows what its candidates would cost:
it rises with the size of the sets to compare and with the frequency of the
shingles in the prefix.  A longer prefix must in turn share more before anything
is compared, so a passage that many documents quote makes no candidates.  A pair
needs as many shared shingles as the lower of its two levels.

Equal sets are joined once.  The sets under one shingle are not paired with each other at first
but with one of them, and each set is compared with the partner it shares most
with, its centre.  Only sets that are then still in different components are paired.
Sets with different centres are paired by the shingles they share.  Sets around
one centre share most of them, so they are paired by what tells them from the
centre instead: at least one of two such sets is not similar to the centre, and can be similar to
the other only if they have many of these differences in common.  So large groups of near copies cost
about one comparison per member, and no link between components is missed.
Sets with too many shingles of their own to reach the threshold are left out of these pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphtables.llm.textarrays import Hasher, byte_slices, lower_ascii, mixed, words
from graphtables.operators.components import component_pairs
from graphtables.operators.iteration import delete_path, is_empty, save_table

WIDTH = 5
#: Frequent shingles whose counts are known to the order; more would only refine it.
MOST_FREQUENT = 50_000
#: A level is at most this part of the set, and fits in so many bits.
LEVEL_PART, LEVEL_BITS = 8, 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """``shingles, cuts``: each text's distinct shingles in order, between its cuts.
    A text of fewer words than a shingle has one, of all its words."""
    starts, ends, text = words(data, offsets)
    hashed = hasher.spans(hasher.sums(lower_ascii(data)), starts, ends)
    counts = np.bincount(text, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    sums = hasher.sums(hashed)
    at = np.arange(len(text))
    kept = (at + WIDTH <= (first + counts)[text]) | (at == first[text])
    at = at[kept]
    shingles = hasher.spans(sums, at, np.minimum(at + WIDTH, (first + counts)[text[at]]))
    order = np.lexsort((shingles, text[at]))
    shingles, owner = shingles[order], text[at][order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new].view(np.int64), np.searchsorted(owner[new], np.arange(len(offsets)))


def set_keys(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set; equal sets have equal keys."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles.view(np.uint64) + np.uint64(77)), dtype=np.uint64)])
    return mixed(total[cuts[1:]] - total[cuts[:-1]] + np.diff(cuts).astype(np.uint64)).view(np.int64)


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(values))


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, row, n, set``, and on one row of every slice of texts the shingles
    that are frequent there (``common``) with their counts."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 1):
                shingles, cuts = shingle_sets(data, offsets, hasher)
                found, counts = np.unique(shingles, return_counts=True)
                often = counts >= max(3, 0.002 * len(cuts))
                at = np.zeros(len(cuts), np.int64)
                at[1:] = often.sum()
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i)[rows.start:rows.stop] for i in (0, 2)], pa.array(np.diff(cuts)),
                     pa.array(set_keys(shingles, cuts)), _lists(at, found[often]), _lists(at, counts[often])],
                    ["doc_id", "row", "n", "set", "common", "counts"])

    return docs.mapInArrow(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, n long, set long, "
                                     "common array<long>, counts array<long>")


def frequent_shingles(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and their estimated counts."""
    found = (described.where(F.size("common") > 0).select(F.arrays_zip("common", "counts").alias("x"))
             .select(F.inline("x")).groupBy("common").agg(F.sum("counts").alias("n"))
             .orderBy(F.desc("n"), "common").limit(MOST_FREQUENT).toArrow())
    shingles, counts = found.column("common").to_numpy(), found.column("n").to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """``shingle, set, tag, last``: the prefix of every set, once per task and set.
    ``tag`` holds the set's size and, in its lowest bits, its level; ``last`` is
    the frequency at which the prefix ends."""
    known, counts = frequent

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = Hasher(), np.zeros(0, np.int64)
        for batch in batches:
            for _, data, offsets in byte_slices(batch, 1):
                shingles, cuts = shingle_sets(data, offsets, hasher)
                keys, size = set_keys(shingles, cuts), np.diff(cuts)
                fresh = np.zeros(len(keys), bool)
                fresh[np.unique(keys, return_index=True)[1]] = True
                fresh &= ~np.isin(keys, seen) & (size > 0)
                seen = np.concatenate([seen, keys[fresh]])
                cost = np.ones(len(shingles), np.int64)
                if len(known):
                    place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    cost = np.where(known[place] == shingles, counts[place], cost)
                owner = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((shingles, cost, owner))
                shingles, cost = shingles[order], cost[order]
                rank = np.arange(len(owner)) - cuts[owner]
                base = size - (percent * size + 99) // 100 + 1
                # mean number of other sets that a shingle of the level 1 prefix leads to
                load = np.bincount(owner, (cost - 1) * (rank < base[owner]), minlength=len(size)) / np.maximum(base, 1)
                level = 1 + (size * (1 + np.log2(1 + load)) / (2 * LEVEL_PART)).astype(np.int64)
                level = np.minimum(level, np.minimum(1 + size // LEVEL_PART, (1 << LEVEL_BITS) - 1))
                take = fresh[owner] & (rank < (base + level - 1)[owner])
                tag = (size << LEVEL_BITS | level)[owner[take]]
                last = cost[(cuts[:-1] + np.minimum(size, base + level - 1) - 1)[owner[take]]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shingles[take], keys[owner[take]], tag, last)],
                                                 ["shingle", "set", "tag", "last"])

    return docs.mapInArrow(prefix, "shingle long, set long, tag long, last long")


def several(rows: DataFrame, by: str, numbered: bool = False) -> DataFrame:
    """The rows whose shingle occurs with two values of ``by`` or more, repeated rows
    once, with their number (``many``), the first set under the shingle (``hub``)
    and its tag.  If ``numbered``, the values of ``by`` under each shingle are counted from
    0 in their order: ``number`` is the row's and ``top`` the last.

    Shingles are read in order, so a task holds the rows of one batch and one shingle.
    """
    names = ["shingle", by, *[c for c in rows.columns if c not in ("shingle", by)]]
    added = ["many", "hub", "hub_tag", *(["number", "top"] if numbered else [])]

    def groups(columns: list[np.ndarray]) -> pa.RecordBatch:
        key = names.index("set")
        new = np.ones(len(columns[0]), bool)
        new[1:] = (columns[0][1:] != columns[0][:-1]) | (columns[key][1:] != columns[key][:-1])
        columns = [c[new] for c in columns]
        change = np.ones(len(columns[0]), bool)
        change[1:] = columns[0][1:] != columns[0][:-1]
        start = np.flatnonzero(change)
        size = np.diff(np.append(start, len(change)))
        last = start + size - 1
        differs = columns[1][start] != columns[1][last]
        keep = np.repeat(differs | (columns[key][start] != columns[key][last]) if by == "place" else differs, size)
        first = np.repeat(start, size)
        columns += [np.repeat(size, size), columns[key][first], columns[names.index("tag")][first]]
        if numbered:
            change[1:] |= columns[1][1:] != columns[1][:-1]
            number = np.cumsum(change)
            columns += [number - number[first], np.repeat(number[last] - number[start], size)]
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], [*names, *added])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            if len(columns[0]):
                cut = np.searchsorted(columns[0], columns[0][-1])
                rest = [c[cut:] for c in columns]
                if cut:
                    yield groups([c[:cut] for c in columns])
        if rest is not None and len(rest[0]):
            yield groups(rest)

    return (rows.select(*names).repartition("shingle").sortWithinPartitions(*dict.fromkeys(["shingle", by, "set"]))
            .mapInArrow(select, ", ".join(f"{c} long" for c in [*names, *added])))


def _spare(tag: str, percent: int) -> Column:
    """How many of its rows a set can do without: one less than the lowest level
    of any set similar to it."""
    similar = F.floor((percent * F.shiftright(tag, LEVEL_BITS) + 99) / 100)
    return F.least(F.floor(similar / (2 * LEVEL_PART)), F.lit((1 << LEVEL_BITS) - 2))


def rarest(lists: DataFrame, percent: int) -> DataFrame:
    """``shingle, place, set, tag, last, most``: each set's rows without the most frequent ones.

    Similar sets share at least as many rows as the lower of their levels, now
    ordered by how many sets each shingle really has.  The rarest of those has all
    others behind it, so each set can spare its last ``lowest level - 1`` rows.
    ``place`` orders the sets of a shingle: first the one with most company, which
    is the likeliest to be similar to the rest.  ``most`` is how many shingles a set
    can have in common with one whose prefix ends later: all but those of its own
    prefix that no other prefix holds.
    """
    size, level = F.shiftright("tag", LEVEL_BITS), F.col("tag").bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))
    behind = F.greatest(F.floor((percent * size + 99) / 100) - level, F.lit(0))
    own = Window.partitionBy("set")
    return (lists.withColumn("left", F.row_number().over(own.orderBy(F.desc("many"), F.desc("shingle"))))
            .withColumn("place", -F.sum("many").over(own)).withColumn("most", behind + F.count(F.lit(1)).over(own)).where(F.col("left") > _spare("tag", percent))
            .select("shingle", "place", "set", "tag", "last", "most"))


def _within_reach(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar, judged by the one whose prefix ends first."""
    needed = percent * (F.shiftright("tag_a", LEVEL_BITS) + F.shiftright("tag_b", LEVEL_BITS))
    most = (F.when(F.col("last_a") < F.col("last_b"), F.col("most_a")).when(F.col("last_b") < F.col("last_a"), F.col("most_b"))
            .otherwise(F.greatest("most_a", "most_b")))
    return (100 + percent) * most >= needed


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """``a, b, n``: pairs that may be similar by size, and how many rows they share."""
    size_a, size_b = F.shiftright("tag_a", LEVEL_BITS), F.shiftright("tag_b", LEVEL_BITS)
    alike = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return (pairs.where(alike).groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("n"), F.max("tag_a").alias("tag_a"), F.max("tag_b").alias("tag_b")))


def _sharing_enough(candidates: DataFrame, percent: int) -> DataFrame:
    """The candidates that share as many rows as similar sets must: the lower of
    their levels, less the rows that ``rarest`` may have taken from either."""
    level_a, level_b = (F.col(t).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1)) for t in ("tag_a", "tag_b"))
    spared = F.greatest(_spare("tag_a", percent), _spare("tag_b", percent))
    return candidates.where(F.col("n") >= F.least(level_a, level_b) - spared)


def _compared(pairs: DataFrame, docs: DataFrame, holders: DataFrame, outcome: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, str]:
    """What ``outcome`` makes of the pairs ``a, b`` with their whole sets, ``set_a`` and ``set_b``,
    and the number of pairs ``around`` each ``a``, saved as a table."""
    pairs, pairs_at = save_table(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct()
    wanted, wanted_at = save_table(wanted.join(holders, "set").select("set", "row"), "sets-to-compare")
    sets, sets_at = save_table(_whole_sets(docs.join(wanted, "row").select("set", "text")), "sets")
    a, b = (sets.select(F.col("set").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    around = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("around"))
    found = save_table(outcome(pairs.join(a.join(around, "a"), "a").join(b, "b")), "compared-sets")
    for place in (pairs_at, wanted_at, sets_at):
        delete_path(docs.sparkSession, place)
    return found


def _similar(percent: int) -> Column:
    common = F.size(F.array_intersect("set_a", "set_b"))
    return 100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)


def _from_centre(pairs: DataFrame, percent: int) -> DataFrame:
    """``centre, set, similar, size, centre_size, differences`` of the pairs of a centre ``a`` and a set ``b``.

    ``differences`` are the shingles that only one of the two has, the set's own first:
    few other sets have those.  They are left out where no other set has this centre.
    """
    differences = F.concat(*[F.array_sort(F.array_except(*x)) for x in (("set_b", "set_a"), ("set_a", "set_b"))])
    return pairs.select(F.col("a").alias("centre"), F.col("b").alias("set"), _similar(percent).alias("similar"),
                        F.size("set_b").cast("long").alias("size"), F.size("set_a").cast("long").alias("centre_size"),
                        F.when(F.col("around") > 1, differences).alias("differences"))


def _around_one_centre(compared: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """``a, b``: sets of one centre but different components that may be similar.

    Sets x and y with dx and dy differences from the centre c, o of them in common, differ in
    ``dx + dy - 2 o`` shingles.  They are similar if that is at most ``r (|x| + |y|)``, with
    ``r = (100 - percent) / (100 + percent)``.  So o is at least ``dx - r (|x| + |y|)``.
    One of them, x, is not similar to c: dx exceeds ``r (|x| + |c|)``, and o exceeds
    ``(dy + r (|c| - |y|)) / 2``.  Two lists in one order that have at least o values in common have one
    among the first ``d - o + 1`` of each, so only these meet.
    """
    less, more = 100 - percent, 100 + percent
    largest = F.floor(100 * F.col("size") / percent)  # of the sets that can be similar
    rows = (compared.where("differences IS NOT NULL").join(components, "set")
            .withColumn("d", F.size("differences").cast("long"))
            .withColumn("excess", more * F.col("d") - less * F.col("size"))
            .withColumn("first", F.floor(less * (F.col("size") + largest) / more) + 1))
    by_centre = less * F.col("centre_size")

    def listed(rows: DataFrame, first: Column, x: str) -> DataFrame:
        return (rows.withColumn("first", first.cast("int"))
                .select("centre", "set", "component", "excess", "d", F.posexplode(F.slice("differences", F.lit(1), F.col("first"))).alias("place", "shingle"))
                .select("centre", "shingle", F.col("set").alias(x), F.col("component").alias(f"component_{x}"),
                        F.col("excess").alias(f"excess_{x}"), (F.col("d") - F.col("place") - 1).alias(f"behind_{x}")))

    far = listed(rows.where(F.col("excess") > by_centre), F.col("first"), "a")
    other = listed(rows, F.least("first", F.col("d") - F.floor((F.col("excess") + by_centre) / (2 * more))), "b")
    # What two lists have in common stands among the values that met or behind the last of those.
    most = F.count(F.lit(1)) + F.least(F.min("behind_a"), F.min("behind_b"))
    return (far.join(other, ["centre", "shingle"]).where("component_a != component_b")
            .groupBy("a", "b").agg(most.alias("most"), F.max(F.col("excess_a") + F.col("excess_b")).alias("excess"))
            .where(2 * more * F.col("most") >= F.col("excess"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _across_centres(parts: DataFrame, percent: int) -> DataFrame:
    """``a, b``: sets of different centres and components that may be similar.

    Two numbers differ first in one of their binary digits.  Rows meet by the digits
    before that one, so rows of the same centre never do.
    """
    digits = F.sequence(F.lit(0), F.length(F.bin("top")) - 1)
    rows = (several(parts.drop("many", "hub", "hub_tag"), "centre", numbered=True).withColumn("digit", F.explode(digits))
            .withColumn("before", F.expr("shiftright(number, digit + 1)")).withColumn("bit", F.expr("shiftright(number, digit) & 1")))
    a, b = (rows.where(F.col("bit") == bit).select("shingle", "digit", "before", *[F.col(c).alias(f"{c}_{x}") for c in ("set", "tag", "last", "most", "component")])
            for bit, x in enumerate("ab"))
    across = (a.join(b, ["shingle", "digit", "before"]).where("component_a != component_b").where(_within_reach(percent))
              .select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "tag_a", "tag_b"))
    return _sharing_enough(_candidates(across, percent), percent).select("a", "b")


def _row_key(doc_id: str, text: str) -> Column:
    """Tells rows apart by id and text, also where ids are null or repeat."""
    return F.xxhash64(F.col(doc_id), F.lit("text"), F.col(text))


def link_similar_texts(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable by links.  Words are runs of
    anything but white space, compared after lower-casing A to Z.  A text
    without words (null or empty too) has no shingles and links with nothing, so
    its row is its own component.  Repeated rows link with each other, rows
    without an id like any other.  An empty table gives no rows.
    """
    return _components(docs, percent, doc_id, text).select("doc_id", "n_shingles", "component_id")


def _components(docs: DataFrame, percent: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id, row, n_shingles, component, component_id``; texts without words have no ``component``."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _row_key(doc_id, text).alias("row"))
    described, _ = save_table(describe_sets(docs), "shingle-sets")
    frequent = frequent_shingles(described)
    lists = rarest(several(prefixes(docs, frequent, percent), "set"), percent)
    shared, shared_at = save_table(several(lists, "place"), "shared-shingles")
    holders = described.groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.max("n").alias("n"))

    # one comparison for each set: with the hub it shares most shingles with
    hubs = shared.where("set != hub").select(F.col("hub").alias("a"), F.col("set").alias("b"),
                                             F.col("hub_tag").alias("tag_a"), F.col("tag").alias("tag_b"))
    first = _candidates(hubs, percent).groupBy("b").agg(F.max(F.struct("n", "a")).alias("best")).select("best.a", "b")
    compared, compared_at = _compared(first, docs, holders, lambda pairs: _from_centre(pairs, percent))
    links = compared.where("similar").select(F.col("centre").alias("a"), F.col("set").alias("b"))

    # whatever could still link two components
    def labelled(links: DataFrame) -> DataFrame:
        pairs = component_pairs(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        return pairs.withColumnsRenamed({"x": "set", "y": "component"})

    parts = (shared.select("shingle", "set", "tag", "last", "most").join(labelled(links), "set", "left")
             .join(compared.select("set", "centre"), "set", "left")
             .withColumns({c: F.coalesce(c, "set") for c in ("component", "centre")}))
    parts, parts_at = save_table(several(parts, "component"), "shared-by-components")
    delete_path(docs.sparkSession, shared_at)
    left = _around_one_centre(compared, parts.select("set", "component").distinct(), percent).unionByName(_across_centres(parts, percent))
    more, _ = _compared(left, docs, holders, lambda pairs: pairs.where(_similar(percent)).select("a", "b"))
    delete_path(docs.sparkSession, parts_at)

    component = labelled(links.unionByName(more))
    grouped = holders.where("n > 0").join(component, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "component").select("set", "component", "component_id")
    filled = described.where("n > 0").join(found, "set")
    alone = described.where("n = 0").withColumn("component_id", F.col("doc_id"))
    return filled.unionByName(alone, allowMissingColumns=True).select(
        "doc_id", "row", F.col("n").alias("n_shingles"), "component", "component_id")


def drop_similar_texts(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the smallest id.

    Of rows that repeat an id and text one stays; another text with the same id
    is a document of its own.  Rows without an id stay, as do texts without words.
    """
    linked = _components(docs, percent, doc_id, text).where("doc_id IS NOT NULL").select("doc_id", "row", "component")
    linked, _ = save_table(linked, "near-copies")
    stays = linked.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("stays"))
    copies = linked.join(stays, "component").where("row != stays.row").select("row").distinct()
    copies, _ = save_table(copies.withColumnRenamed("row", "__row"), "copies-to-drop")
    kept = docs.withColumn("__row", _row_key(doc_id, text)).join(copies, "__row", "left_anti")
    repeated, _ = save_table(linked.groupBy(F.col("row").alias("__row")).count().where("count > 1").drop("count"), "repeated-rows")
    if not is_empty(repeated):
        kept = (kept.join(repeated, "__row", "left_anti")
                .unionByName(kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def _whole_sets(rows: DataFrame) -> DataFrame:
    """``set, shingles`` of the texts that have the wanted set; a repeated id may
    stand for other texts too.  Each set comes once from a task."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = Hasher(), np.zeros(0, np.int64)
        for batch in batches:
            for part, data, offsets in byte_slices(batch, 1):
                shingles, cuts = shingle_sets(data, offsets, hasher)
                keys = set_keys(shingles, cuts)
                fresh = np.zeros(len(keys), bool)
                fresh[np.unique(keys, return_index=True)[1]] = True
                fresh &= ~np.isin(keys, seen) & (keys == batch.column(0)[part.start:part.stop].to_numpy())
                seen = np.concatenate([seen, keys[fresh]])
                yield pa.RecordBatch.from_arrays([pa.array(keys), _lists(cuts, shingles)], ["set", "shingles"]).filter(pa.array(fresh))

    return rows.mapInArrow(whole, "set long, shingles array<long>")
