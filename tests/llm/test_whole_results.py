"""Cases in which a result could be lost: repeated and missing ids, short benchmark
items, sources repeated very often.  All texts are made up for these tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from graphtables.llm.decontamination import mark_leaks
from graphtables.llm.mixing import mix_sources, poisson_distributions
from graphtables.llm.similar_texts import drop_similar_texts, link_similar_texts

RNG = random.Random(21)
VOCABULARY = ["".join(RNG.choice(["ba", "do", "ki", "lu", "men", "tor", "sa", "vi", "re", "po"]) for _ in range(RNG.randint(1, 4)))
              for _ in range(3000)]


def words(n):
    return [RNG.choice(VOCABULARY) for _ in range(n)]


def changed(base, *places):
    return [f"other{i}" if i in places else w for i, w in enumerate(base)]


def test_unique_text_with_a_repeated_id_stays(spark):
    base, unique = words(100), words(100)
    rows = [(1, base), (5, changed(base, 50)), (5, unique), (5, unique), (None, base)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    assert sorted(map(tuple, drop_similar_texts(docs).collect()), key=str) == sorted(
        [(1, " ".join(base)), (5, " ".join(unique)), (None, " ".join(base))], key=str)


def test_link_through_a_row_without_an_id(spark):
    base = words(100)
    chain = [(1, base), (None, changed(base, 20, 50)), (2, changed(base, 20, 50, 70, 90))]  # 1 and 2 share too little
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in chain], "doc_id long, text string")
    assert {r["component_id"] for r in link_similar_texts(docs).collect()} == {1}
    assert len({r["component_id"] for r in link_similar_texts(docs.where("doc_id IS NOT NULL")).collect()}) == 2


def test_short_items_of_a_large_benchmark_are_found(spark):
    texts = {i: words(RNG.randint(60, 400)) for i in range(3000)}
    items = {}
    for i, text in texts.items():
        n = (10, 12, 15, 20, 30, 45)[i % 6]
        start = RNG.randrange(len(text) - n)
        items[i] = text[start:start + n]
    clean = {10_000 + i: words(200) for i in range(300)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in (texts | clean).items()], "doc_id long, text string").repartition(8)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in mark_leaks(docs, benchmark).collect()}
    for place in range(6):
        asked = range(place, 3000, 6)
        assert sum(i in found[i] for i in asked) >= 0.95 * len(asked), place
    assert not any(found[i] for i in clean)


@pytest.mark.parametrize("mean", [0.0, 0.3, 7.0, 400.0, 1e6])
def test_poisson_distribution(spark, mean):
    row = poisson_distributions(spark.createDataFrame([("a", mean)], "source string, mean double")).first()
    k = row["first"] + min(len(row["sums"]) - 1, int(mean) - row["first"] if mean > 1 else 0)
    spread = range(max(0, k - int(12 * math.sqrt(mean)) - 40), k + 1)
    exact = math.fsum(math.exp(j * math.log(mean) - mean - math.lgamma(j + 1)) for j in spread) if mean else 1.0
    assert math.isclose(row["sums"][k - row["first"]], exact, abs_tol=1e-8)
    assert math.isclose(row["sums"][-1], 1, abs_tol=1e-8) and row["sums"] == sorted(row["sums"])


def test_tiny_source_in_a_large_mixture(spark):
    docs = spark.createDataFrame([(1, "x", "tiny", 0), (2, "y" * 200_000, "large", 0)], "doc_id long, text string, source string, COPY_NO int")
    mixed = mix_sources(docs, weights={"tiny": 1.0, "large": 1.0})
    assert mixed.columns == ["doc_id", "text", "source", "copy_no"]
    copies = mixed.where("doc_id = 1").agg(F.count(F.lit(1)), F.max("copy_no")).first()
    assert abs(copies[0] - 50_000) < 1500 and copies[0] == copies[1]
