"""Put documents into shards of near equal size, linked documents together.

Documents that share a link key are neighbours.  A document has many keys: by
default its whole text and its phrases, so equal texts, near copies and
documents that quote the same passage are linked.  Linked documents start with
those they share most keys with and then move, round by round, to the shard that
holds most of their neighbours' bytes over all keys, as far as that shard's quota
allows (balanced label propagation).  Documents without neighbours cost no cut
edge wherever they lie, so they fill the shards up to equal size at the end.

Quotas need running sums over the movers.  These are taken over cells: movers
are summed by a hash cell first, so the window sees a fixed number of rows, and
whole cells are let in until the quota is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphtables.operators.iteration import RoundState, save_table

#: Cells of link keys, and of rows within them, by which movers are admitted.
KEY_CELLS, ROW_CELLS = 256, 16
#: Cells of rows for running sums over all documents.
FILL_CELLS = 4096
#: A document larger than this part of a shard is placed by rank, not by running sum.
LARGE_PART = 1 / 64
#: One in so many different words ends a phrase; shorter phrases than so many characters link nothing.
PHRASE_WORDS, PHRASE_CHARS = 8, 30


def _cell(key: Column, cells: int, salt: str) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(cells)).cast("int")


def phrase_keys(text: Column) -> Column:
    """Keys of a text and of its phrases, as an array.

    A word ends a phrase by its own hash, so a passage has the same phrases
    wherever it stands.  Case, white space and punctuation do not matter.
    """
    words = F.split(F.lower(text), r"[\s\p{Z}\p{P}]+")
    marked = F.transform(words, lambda w: F.when(F.xxhash64(w) % PHRASE_WORDS == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    phrases = F.filter(F.split(F.array_join(marked, " "), "\n"), lambda p: F.length(p) >= PHRASE_CHARS)
    return F.array_append(F.transform(phrases, lambda p: F.xxhash64(p)), F.xxhash64(text, F.lit("text")))


def shared_links(rows: DataFrame) -> DataFrame:
    """``row, link, weight`` from ``row, keys``, without keys that only one row has.
    Keys that the same rows have are one link; its weight is their number."""
    keys = rows.select("row", F.explode(F.array_distinct("keys")).alias("key"))
    held = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row")).alias("holders"))
    shared = held.where("n > 1").select("key", F.xxhash64("n", "holders").alias("link"))
    return keys.join(shared, "key").groupBy("row", "link").agg(F.count(F.lit(1)).alias("weight"))


def _admitted(rows: DataFrame, shard: str, room: dict[int, float]) -> DataFrame:
    """``rows`` with ``fits``: whether the row's cell lies within the room of
    the shard named by column ``shard``.  Cells of one link key are adjacent, so
    at most one key per shard is split by the quota."""
    rows = (rows.withColumn("key_cell", _cell(F.col("link"), KEY_CELLS, "key"))
            .withColumn("row_cell", _cell(F.col("row"), ROW_CELLS, "row")))
    cells = rows.groupBy(shard, "key_cell", "row_cell").agg(F.sum("size").alias("bytes"))
    so_far = F.sum("bytes").over(Window.partitionBy(shard).orderBy("key_cell", "row_cell"))
    limits = F.create_map(*[F.lit(x) for s, r in room.items() for x in (int(s), float(r))])
    cells = cells.withColumn("fits", so_far <= limits[F.col(shard)]).drop("bytes")
    # at most shards * KEY_CELLS * ROW_CELLS rows
    return rows.join(F.broadcast(cells), [shard, "key_cell", "row_cell"]).drop("key_cell", "row_cell")


def _loads(rows: DataFrame, shards: int) -> dict[int, float]:
    """Bytes by shard: one row for each."""
    found = {r["shard"]: float(r["n"]) for r in rows.groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    return {s: found.get(s, 0.0) for s in range(shards)}


def _wishes(state: DataFrame, links: DataFrame, allowed: Column) -> DataFrame:
    """``row, wanted``: the ``allowed`` shard ``to`` with most of a row's
    neighbours, where that is more than its own shard has.

    Each link has votes by its weight, divided over the shards by the bytes of
    the link's other rows there.
    """
    held = links.join(state.select("row", "size", "shard", F.col("link").alias("main")), "row")
    spread = held.groupBy("link", "shard").agg(F.sum("size").alias("bytes")).groupBy("link").agg(
        F.sum("bytes").alias("total"), F.collect_list(F.struct(F.col("shard").alias("to"), "bytes")).alias("spread"))  # one entry a shard
    votes = held.join(spread, "link").select("row", "size", "shard", "main", "weight", "total", F.inline("spread"))
    others = F.col("bytes") - F.when(F.col("to") == F.col("shard"), F.col("size")).otherwise(0)
    votes = (votes.groupBy("row", "shard", "main", "to")
             .agg(F.round(F.sum(F.col("weight") * others / (F.col("total") - F.col("size"))), 6).alias("vote")))
    # of equal votes, one chosen by hash: links do not all prefer the same shard
    best = F.max(F.when(allowed, F.struct("vote", F.xxhash64("main", "to").alias("tie"), "to")))
    own = F.max(F.when(F.col("to") == F.col("shard"), F.col("vote")))
    return (votes.groupBy("row").agg(best.alias("best"), own.alias("own"))
            .where("best.vote > own").select("row", F.col("best.to").alias("wanted")))


def propagate_labels(linked: DataFrame, links: DataFrame, shards: int, capacity: float, max_rounds: int = 8) -> DataFrame:
    """Move ``linked`` rows (``row, link, size, shard``, other columns kept)
    towards the shard holding most of their neighbours by ``links`` (``row,
    link, weight``).

    A shard takes no more than its free room in a round; rows of one ``link`` of
    ``linked`` are let in together.  Rounds lead to higher and to lower shards in
    turn, so neighbours do not swap places.  Ends when no row can move either
    way, or after ``max_rounds``.
    """
    rounds = RoundState(linked.sparkSession, "shard-labels")
    state = rounds.save(0, linked)
    columns, idle = linked.columns, 0
    for n in range(1, max_rounds + 1):
        room = {s: max(0.0, capacity - load) for s, load in _loads(state, shards).items()}
        open_shards = [s for s, free in room.items() if free > 0.001 * capacity]
        if not open_shards:
            break
        onward = F.col("to") > F.col("shard") if n % 2 else F.col("to") < F.col("shard")
        wish = state.join(_wishes(state, links, onward & F.col("to").isin(open_shards)), "row", "left")
        movers = _admitted(wish.where("wanted IS NOT NULL"), "wanted", room)
        moved = movers.withColumn("shard", F.when(F.col("fits"), F.col("wanted")).otherwise(F.col("shard")))
        stay = wish.where("wanted IS NULL").select(*columns, F.lit(False).alias("fits"))
        state = rounds.save(n, moved.select(*columns, "fits").unionByName(stay),
                            {"moved": F.count_if(F.col("fits"))}).select(*columns)
        idle = 0 if rounds.metrics["moved"] else idle + 1
        if idle == 2:
            break
    rounds.cleanup()
    return state


def _place_large(rows: DataFrame, shards: int) -> DataFrame:
    """Deal rows out by falling size, to and fro over the shards."""
    k = F.row_number().over(Window.orderBy(F.desc("size"), "row")) - 1  # at most shards / LARGE_PART rows
    turn = F.pmod(k, F.lit(shards))
    back = F.pmod(F.floor(k / shards), F.lit(2)) == 1
    return rows.withColumn("shard", F.when(back, shards - 1 - turn).otherwise(turn).cast("int"))


def _start(rows: DataFrame, shards: int, mean: float) -> DataFrame:
    """``rows`` with a first shard: one for all rows of a link, the large links
    dealt out evenly.  Rows of a link with more than half a shard's bytes start
    apart and gather where there is room."""
    sizes = rows.groupBy("link").agg(F.sum("size").alias("size")).where(F.col("size") > mean * LARGE_PART)
    large = _place_large(sizes.withColumnRenamed("link", "row"), shards).select(
        F.col("row").alias("link"), F.col("shard").alias("dealt"), (F.col("size") > mean / 2).alias("apart"))
    by_row, by_link = (_cell(F.col(c), shards, "start") for c in ("row", "link"))
    return (rows.join(F.broadcast(large), "link", "left")  # at most shards / LARGE_PART rows
            .withColumn("shard", F.when(F.col("apart"), by_row).otherwise(F.coalesce("dealt", by_link))).drop("dealt", "apart"))


def _running(rows: DataFrame, value: Column, name: str, by: list[str], order: list[str]) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before each, within the
    groups of ``by``: offsets of cells plus a running sum within the cell."""
    rows = rows.withColumn("cell", _cell(F.col("row"), FILL_CELLS, "fill"))
    cells = rows.groupBy(*by, "cell").agg(F.sum(value).alias("n"))
    before = Window.partitionBy(*by).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*by, "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy(*by, "cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inner", F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .join(F.broadcast(cells), [*by, "cell"])  # at most shards * FILL_CELLS rows
            .withColumn(name, F.col("offset") + F.col("inner")).drop("offset", "inner", "cell"))


def _fill(rows: DataFrame, room: dict[int, float]) -> DataFrame:
    """Give each shard a share of ``rows`` in proportion to its room."""
    total = float(rows.agg(F.sum("size")).first()[0] or 0)
    free = sum(room.values())
    shares = {s: (r / free if free else 1 / len(room)) * total for s, r in room.items()}
    shard, upto = F.lit(max(shares)), sum(shares.values())
    for s in sorted(shares, reverse=True):
        shard = F.when(F.col("start") + F.col("size") / 2 <= upto, F.lit(s)).otherwise(shard)
        upto -= shares[s]
    return _running(rows, F.col("size"), "start", [], ["row"]).withColumn("shard", shard.cast("int")).drop("start")


def balanced_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text",
                    links: Column | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1).  Sizes of shards are
    near equal; linked rows lie together as far as the shards can hold them.
    ``links`` is an array of 64-bit keys for each row: rows with a key in common
    are linked, the more keys the stronger.  Without it ``phrase_keys`` of the
    text are taken.  ``slot`` counts each shard's rows from 0 without gaps.
    Repeated rows are placed like any other rows of equal text; null and empty
    texts count as equal; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body).cast("long") + 1).alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"), (phrase_keys(body) if links is None else links).alias("keys"))
    rows, _ = save_table(rows.withColumn("row", F.monotonically_increasing_id()), "shard-rows")

    links, _ = save_table(shared_links(rows), "shard-links")
    strongest = links.groupBy("row").agg(F.max(F.struct("weight", "link"))["link"].alias("link"))
    rows = rows.drop("keys").join(strongest, "row", "left").withColumn("linked", F.col("link").isNotNull())
    rows, _ = save_table(rows, "shard-linked-rows")
    total = float(rows.agg(F.sum("size")).first()[0] or 0)
    mean = total / shards
    large = F.col("size") > mean * LARGE_PART
    sums = rows.groupBy("linked", large.alias("large")).agg(F.sum("size").alias("n")).collect()  # four rows at most
    held = sum(r["n"] for r in sums if r["linked"])
    small = sum(r["n"] for r in sums if not r["linked"] and not r["large"])

    start = _start(rows.where("linked").drop("linked"), shards, mean)
    capacity = (held + 0.8 * small) / shards  # the rest evens out the sizes
    placed = propagate_labels(start, links, shards, capacity)
    placed, _ = save_table(_admitted(placed, "shard", dict.fromkeys(range(shards), capacity)), "shard-linked")
    free = rows.where("NOT linked").drop("linked").unionByName(placed.where("NOT fits").drop("fits", "shard"))
    fixed = placed.where("fits").drop("fits").unionByName(_place_large(free.where(large), shards), allowMissingColumns=True)
    fixed, _ = save_table(fixed, "shard-fixed")
    room = {s: max(0.0, mean - load) for s, load in _loads(fixed, shards).items()}
    done, _ = save_table(fixed.unionByName(_fill(free.where(~large), room)), "shard-final")
    slots = _running(done, F.lit(1).cast("long"), "slot", ["shard"], ["row"])
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot")
