"""Document operators on small tables built here, odd rows included.

All texts, names, numbers and addresses are made up for these tests.
"""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from graphtables.llm.decontamination import mark_leaks
from graphtables.llm.exact_copies import exact_copies
from graphtables.llm.language_id import identify_languages, train_languages
from graphtables.llm.mixing import mix_sources
from graphtables.llm.personal_data import find_personal_data
from graphtables.llm.quality import grade_documents, train_grader
from graphtables.llm.repeated_text import merged, remove_repeated_text
from graphtables.llm.sharding import balanced_shards
from graphtables.llm.similar_texts import drop_similar_texts, link_similar_texts
from graphtables.llm.textarrays import byte_slices
from graphtables.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, source string, n long"
RNG = random.Random(3)
SYLLABLES = ["ba", "do", "ki", "lu", "men", "tor", "sa", "vi", "re", "po", "zun", "gal"]


def words(n, rng=RNG, syllables=SYLLABLES):
    return ["".join(rng.choice(syllables) for _ in range(rng.randint(2, 4))) for _ in range(n)]


def prose(n, rng=RNG):
    return " ".join(words(n, rng))


LONG = prose(6000)
BASE = words(120)
NEAR = [*BASE[:60], "changed", *BASE[61:]]
PASSAGE = prose(60)
ODD = [
    (1, None, "a", 1), (2, "", "a", None), (3, "   \n", None, 1), (4, LONG, "a", 2), (5, LONG.upper(), "b", 2),
    (6, " ".join(BASE), "b", 3), (7, " ".join(NEAR), "b", 3), (7, " ".join(NEAR), "b", 3), (None, " ".join(BASE), None, 0),
    (8, f"{prose(40)} {PASSAGE} {prose(30)}", "a", 1), (9, f"{prose(5)} {PASSAGE} {prose(50)}", "a", 1),
    (10, "ab " * 200, "a", 1), (11, "one two", "c", 1), (12, "One two", "c", 1), (13, "ü" * 150 + "é", "c", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(docs, empty):
    rows = exact_copies(docs, counters=2).collect()
    groups = {}
    for i, text, _, _ in ODD:
        groups.setdefault(hashlib.sha256(lower(text).encode()).digest(), []).append(i)
    assert len(rows) == len(ODD)
    for row in rows:
        ids = groups[bytes(row["digest"])]
        assert row["doc_id"] in ids and row["group_size"] == len(ids)
        assert row["keep_id"] == max(i for i in ids if i is not None)
    assert Counter(bytes(r["digest"]) for r in rows if r["kept"]) == dict.fromkeys(groups, 1)
    assert exact_copies(empty).count() == 0


def test_repeated_text_matches_brute_force(docs, empty):
    length = 40
    texts = [(i, (t or "").encode()) for i, t, _, _ in ODD]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    expected = []
    for i, t in texts:
        gone = set()
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone.update(range(k, k + length))
        expected.append((str(i), bytes(b for k, b in enumerate(t) if k not in gone)))
    found = [(str(r["doc_id"]), bytes(r["kept"])) for r in remove_repeated_text(docs, length=length).collect()]
    assert sorted(found) == sorted(expected)
    assert remove_repeated_text(empty).count() == 0


def test_parts_of_texts_are_taken_in_small_slices():
    bodies = [b"\xa9 cut within a letter", None, b"x" * 50, b"y"]  # made up for this test
    batch = pa.RecordBatch.from_arrays([pa.array(bodies, pa.binary())], ["body"])
    found = [(rows.start, rows.stop, data.tobytes()) for rows, data, _ in byte_slices(batch, 0, most=30)]
    assert found == [(0, 2, bodies[0]), (2, 3, bodies[2]), (3, 4, bodies[3])]


def test_repeated_runs_are_joined_before_they_reach_their_text(spark):
    runs = [(key, at, at + 40) for key in range(5) for at in [*range(3000), *range(3100, 3105), 9000]]
    found = merged(spark.createDataFrame(runs, "key long, first long, last long").repartition(3)).collect()
    assert sorted(map(tuple, found)) == [(k, *run) for k in range(5) for run in ((0, 3039), (3100, 3144), (9000, 9040))]


def shingles(text):
    w = lower(text).split()
    return frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


def test_similar_texts_match_brute_force(spark, empty):
    rng = random.Random(8)
    rows = [(i, t) for i, t, _, _ in ODD if i is not None]
    for group in range(6):  # chains of edits: ends of a chain may link through its middle only
        text = words(rng.randint(8, 90), rng)
        for _ in range(8):
            text = list(text)
            text[rng.randrange(len(text))] = "edit"
            rows.append((100 + len(rows), " ".join(text)))
    sets = [(i, shingles(t)) for i, t in rows]
    part = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 75 * len(a | b) and part[j] < part[i]:
                    part[i], changed = part[j], True
    found = link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == part
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets}
    assert link_similar_texts(empty).count() == 0


def test_one_of_each_group_stays(docs):
    kept = drop_similar_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [1, 2, 3, 4, 6, 8, 9, 10, 11, 13]


def test_personal_data(spark, empty):
    text = "Mail a.b@ex-ample.org_c@d.net or host 10.0.0.300, ip 10.0.0.25; card 4111 1111 1111 1111, not 4111 1111 1111 1112. " \
           "Call +49 (30) 123456-78. Account GB82 WEST 1234 5698 7654 32 OK, not GB83 WEST 1234 5698 7654 32"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "9" * 20_000)], "doc_id long, text string")
    found = {r["doc_id"]: r["personal_data"] for r in find_personal_data(frame).collect()}
    assert [(s["kind"], s["value"]) for s in found[1]] == [
        ("email", "a.b@ex-ample.org"), ("email", "_c@d.net"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 123456-78"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert all(text[s["start"]:s["end"]] == s["value"] for s in found[1])
    assert found[1][2]["score"] > 0.6 and found[2] == [] and found[3] == []  # "ip" stands before the address
    assert find_personal_data(empty).count() == 0


def test_mixing_follows_the_weights(spark, docs, empty):
    rows = [(i, "x" * 99, "big" if i % 10 else "small", i) for i in range(4000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), weights={"big": 1, "small": 1}, seed=1)
    counts = Counter(r["source"] for r in mixed.select("source").collect())
    assert abs(counts["big"] - 2000) < 200 and abs(counts["small"] - 2000) < 200
    assert mixed.columns == ["doc_id", "text", "source", "n", "copy_no"]
    assert {r["source"] for r in mix_sources(docs, scale=30.0).select("source").collect()} == {"a", "b", "c", None}
    assert mix_sources(empty).count() == 0


def test_shards_are_even_and_hold_groups_together(spark, docs, empty):
    rng = random.Random(2)
    rows = [(i, f"copy {i % 50} " * 20 if i % 3 == 0 else prose(rng.randint(5, 60), rng)) for i in range(1500)]
    placed = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    sizes, slots, groups = Counter(), {}, {}
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        if r["doc_id"] % 3 == 0:
            groups.setdefault(r["doc_id"] % 50, set()).add(r["shard"])
    assert len(placed) == 1500 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(g) > 1 for g in groups.values()) <= 4  # at most one group is split by each shard's quota
    assert balanced_shards(docs).count() == len(ODD)
    assert balanced_shards(empty).count() == 0


def test_shards_hold_linked_texts_together(spark):
    rng = random.Random(5)
    passages = [words(60, rng) for _ in range(100)]
    rows = []
    for i in range(1200):
        text = list(passages[i % 100]) if i % 3 else words(80, rng)
        if i % 3 == 1:
            text[rng.randrange(60)] = "changed"
        if i % 3 == 2:
            text = words(20, rng) + text + words(20, rng)
        rows.append((i, " ".join(text), [i % 7 * 1000 + i % 2, i]))
    frame = spark.createDataFrame(rows, "doc_id long, text string, keys array<bigint>")

    def apart(placed, key):
        """Share of linked rows outside the shard that holds most of their group."""
        groups = {}
        for r in placed.collect():
            if key(r["doc_id"]) is not None:
                groups.setdefault(key(r["doc_id"]), Counter())[r["shard"]] += 1
        return 1 - sum(max(g.values()) for g in groups.values()) / sum(sum(g.values()) for g in groups.values())

    assert apart(balanced_shards(frame, shards=4), lambda i: i % 100 if i % 3 else None) < 0.1
    by_keys = balanced_shards(frame, shards=2, links=frame["keys"])
    assert apart(by_keys, lambda i: i % 14) < 0.2 and by_keys.count() == 1200


def test_leaks(spark, docs, empty):
    reworded = PASSAGE.split()
    reworded[10], reworded[30] = "other", "words"
    items = spark.createDataFrame([(1, " ".join(reworded)), (2, prose(40)), (3, None), (4, "one two")], "item_id long, text string")
    marked = mark_leaks(docs, items)
    found = {(r["doc_id"], leak["item_id"]) for r in marked.collect() for leak in r["leaks"]}
    assert found == {(8, 1), (9, 1)}
    assert marked.columns == [*docs.columns, "leaks"] and marked.count() == len(ODD)
    assert mark_leaks(empty, items).count() == 0
    assert mark_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0


def test_grades_toxicity_and_languages_on_held_out_rows(spark, docs, empty):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(300):
        text, kind = words(60, rng), i % 3
        if kind == 0:
            text = [w.upper() + "!!" for w in text]
        if kind == 1:
            for _ in range(4):
                text[rng.randrange(60)] = rng.choice(["nastily", "nastier", "horridly", "horrider"])
        rows.append((i, " ".join(text), "x", i))
        labels.append((i, kind, int(kind == 1)))
    frame = spark.createDataFrame(rows, SCHEMA)
    labelled = spark.createDataFrame(labels, "doc_id long, grade int, toxic int")
    seen, held = labelled.where("doc_id % 5 != 0"), {i: (g, t) for i, g, t in labels if i % 5 == 0}

    grader = train_grader(frame, seen, grades=3)
    assert grader.thresholds[0] < grader.thresholds[1]
    graded = {r["doc_id"]: r for r in grade_documents(frame, grader).collect()}
    assert all((graded[i]["tail_probability"] > 0.5) == (g > 0) for i, (g, _) in held.items())
    odd = {r["doc_id"]: r["expected_grade"] for r in grade_documents(docs, grader).collect()}
    assert odd[1] == odd[2] == odd[3] == 0 and len(odd) == len({x[0] for x in ODD})

    model = train_toxicity(frame, seen)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(frame, model).collect()}
    right = sum((scores[i] > 0.5) == t for i, (_, t) in held.items())
    assert right >= 0.9 * len(held)
    assert all(0 <= r["score"] <= 1 for r in score_toxicity(docs, model).collect())
    for scorer in (lambda: score_toxicity(empty, train_toxicity(empty, labelled)), lambda: grade_documents(empty, train_grader(empty, labelled, 3))):
        assert scorer().count() == 0


def test_languages(spark, docs, empty):
    rng = random.Random(6)
    kinds = {"aa": SYLLABLES[:6], "bb": SYLLABLES[6:], "cc": ["ña", "öl", "ba", "vi"]}
    rows = [(i, " ".join(words(30, rng, kinds[k])).title(), k) for i, k in enumerate(list(kinds) * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(frame.where("doc_id < 90"))
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(frame, model).collect()}
    assert all(found[i] == k for i, _, k in rows)
    odd = [r for r in identify_languages(docs, model).collect() if r["doc_id"] in (1, 2, 3)]
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in odd) and len(odd) == 3
    assert identify_languages(empty, train_languages(frame.limit(0))).count() == 0


def test_languages_of_repeated_texts_are_learned(spark):
    rng = random.Random(7)
    kinds = {"aa": SYLLABLES[:6], "bb": SYLLABLES[6:]}
    rows = [(" ".join(words(30, rng, kinds[k])), k) for k in list(kinds) * 50]
    copies = spark.range(20_000).selectExpr("'zun zun' AS text", "'bb' AS lang")
    frame = spark.createDataFrame(rows, "text string, lang string")
    model = train_languages(frame.unionByName(copies))
    fresh = [(i, " ".join(words(30, rng, kinds[k])), k) for i, k in enumerate(list(kinds) * 20)]
    found = identify_languages(spark.createDataFrame(fresh, "doc_id long, text string, lang string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: k for i, _, k in fresh}
    assert train_languages(frame, sample_docs=0).languages == ["aa", "bb"]  # one text each


def test_languages_of_many_scripts_are_told_apart(spark):
    rng = random.Random(8)
    scripts = {"aa": (0x430, 32), "bb": (0x561, 38), "cc": (0x4E00, 300), "dd": (0x5E00, 300)}
    alphabets = {k: [chr(first + i) for i in range(n)] for k, (first, n) in scripts.items()}
    rows = [(i, " ".join(words(40, rng, alphabets[k])), k) for i, k in enumerate(list(scripts) * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(frame, train_languages(frame.where("doc_id < 120"))).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: k for i, _, k in rows}
