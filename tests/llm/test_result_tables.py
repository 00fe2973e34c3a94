"""Whole result tables of the document jobs against plain Python models.

All texts, names, numbers and addresses are made up for these tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from graphtables.llm import queries
from graphtables.llm.exact_copies import exact_copies, frequent_keys

RNG = random.Random(11)
WORDS = ["river", "stone", "lamp", "Cloud", "ünder", "north", "paper", "seven", "glass", "tree", "走", "salt"]
FOUND = ["ann.lee@mail.example.org", "@x.y a@b.c.", "10.0.0.255", "1.2.3.400", "4111 1111 1111 1111", "4111-1111-1111-1112",
         "+49 (30) 1234567", "+1 23", "5500005555555559", "007.1.1.1", "12.1.1.1.5", "+49 170 4111111111111111"]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


PASSAGE = prose(70)
TEXTS = [None, "", "A b C", "a B c", PASSAGE, f"{prose(9)} {PASSAGE} {prose(40)}", f"{PASSAGE} {PASSAGE}", prose(900), "ab" * 300,
         *["Same text"] * 30, *[" ".join(x for f in RNG.sample(FOUND, 5) for x in (prose(2), f)) for _ in range(30)], "".join(FOUND)]
DOCS = [(3 * i + 1, text, "s") for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(DOCS, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(spark, folder):
    groups = defaultdict(list)
    for i, text, _ in DOCS:
        groups[lower(text)].append(i)
    expected = {(i, max(g), len(g), i == max(g), sha256(text.encode())) for text, g in groups.items() for i in g}
    rows = queries.resolve_exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(rows) == len(DOCS) and set(map(tuple, rows)) == expected


def test_a_frequent_text_and_rare_ones_are_resolved_alike(spark):
    rows = [(i, "often" if i % 10 else f"rare {i // 20}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keyed = docs.select(F.xxhash64("text").alias("key"), "text")
    often = keyed.where("text = 'often'").first()["key"]
    assert [r["key"] for r in frequent_keys(keyed, "key", counters=2).collect()] == [often]
    largest, sizes = {text: i for i, text in rows}, Counter(text for _, text in rows)
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(docs, counters=2).collect()}
    assert got == {(i, largest[text], sizes[text], i == largest[text]) for i, text in rows}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    spans = []
    for rank, (kind, pattern) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), rank, m.end(), kind))
    return sorted(spans)


def test_personal_data(spark, folder):
    rows = {r["doc_id"]: r for r in queries.personal_data(spark, folder).collect()}
    assert len(rows) == len(DOCS)
    every = Counter()
    for i, text, _ in DOCS:
        spans = personal(text)
        counts = Counter(s[3] for s in spans)
        every += counts
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert [rows[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [counts[k] for k in ("email", "ip", "card", "phone")], text
        assert rows[i]["base_sha256"] == sha256(listed.encode()) and rows[i]["spans"] == listed, text
    assert min(every[k] for k in ("email", "ip", "card", "phone")) > 5


def test_repeated_text(spark, folder):
    bodies = {i: (text or "").encode() for i, text, _ in DOCS}
    seen = Counter(b[k:k + 200] for b in bodies.values() for k in range(len(b) - 199))
    expected = set()
    for i, b in bodies.items():
        gone = {x for k in range(len(b) - 199) if seen[b[k:k + 200]] > 1 for x in range(k, k + 200)}
        runs = sum(x - 1 not in gone for x in gone)
        expected.add((i, len(b), len(gone), runs, sha256(bytes(c for k, c in enumerate(b) if k not in gone))))
    rows = queries.repeated_text(spark, folder).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert len(rows) == len(DOCS) and set(map(tuple, rows)) == expected and sum(r[2] for r in expected) > 1000


def test_shards(spark, folder):
    rows = {r["doc_id"]: r for r in queries.shard_documents(spark, folder).collect()}
    assert len(rows) == len(DOCS) and all(r["law"] == "bytes" and 0 <= r["shard"] < 8 and r["grown_shard"] is None for r in rows.values())
    slots = defaultdict(list)
    for i, text, _ in DOCS:
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[rows[i]["shard"]].append(rows[i]["slot"])
    assert all(len({*s}) == len(s) == max(s) - min(s) + 1 and min(s) in (0, 1) for s in slots.values())
