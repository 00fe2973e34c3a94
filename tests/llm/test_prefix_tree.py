"""The tree of conversation beginnings against a plain model.  All turns are made up for these tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from graphtables.llm import prefix_tree as module
from graphtables.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, parent string"
RNG = random.Random(8)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def model(convs):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children.update(node[:-1] for node in members if node)
    for node, found in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(found) - 1) * words
            leaves[node[:d]] += children[node] == 0
    rows = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(convs[c]) == len(node))
        rows.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node],
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def convs():
    """Few different turns, so that many beginnings are shared; one conversation is long,
    one has no turns, and many are the same."""
    turns = [("user", "hi there"), ("assistant", "hello"), ("user", ""), ("", "a b\tc"), ("userhi", " there")]
    found = {c: [RNG.choice(turns) for _ in range(RNG.randint(1, 6))] for c in range(-5, 150)}
    found |= {c: turns[:3] for c in range(200, 330)} | {400: turns * 15, 401: [*turns * 10, ("user", "end")], 402: []}
    return found


def table(spark, convs):
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in convs.items()
            for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", "x"))
    RNG.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(6), spark.createDataFrame([(c,) for c in convs], "conv_id long")


@pytest.mark.parametrize("noise", [0.0, 0.5, 1.0])
def test_equals_model(spark, convs, monkeypatch, noise):
    """Also when the sketch takes half of all single beginnings, or all, for shared ones."""
    exact = module.crowded_cells

    def crowded(prefixes, cells):
        bits = exact(prefixes, cells)
        return bits | np.packbits(np.random.default_rng(1).random((2, cells)) < noise ** 0.5, axis=1)

    monkeypatch.setattr(module, "crowded_cells", crowded)
    got = prefix_tree(*table(spark, convs), cells=1 << 16)
    assert got.columns == COLUMNS
    assert sorted((tuple(r) for r in got.collect()), key=str) == model(convs)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([(None, 1, "user", "x", "")], SCHEMA), cells=1 << 16).collect() == []


def test_sketch_finds_most_single_beginnings(spark):
    turns = spark.range(20_000).selectExpr("id AS conv_id", "0 AS turn", "'user' AS role", "string(id div 2 * (id % 4 div 2)) AS text")
    rows = module.screened(module.beginnings(turns, None, "conv_id", "turn", "role", "text"), 1 << 20).where("depth = 1")
    shared = {r["conv_id"] for r in rows.where("shared").collect()}
    texts = [str(i // 2 * (i % 4 // 2)) for i in range(20_000)]
    counts = Counter(texts)
    truly = {i for i, t in enumerate(texts) if counts[t] > 1}
    assert truly <= shared and len(shared - truly) < 100
