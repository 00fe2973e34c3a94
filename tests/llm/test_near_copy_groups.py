"""Large groups of near copies of which many are just too different to link."""

import random

import pytest

from graphtables.llm import similar_texts


def edited_copies(texts: int, seed: int = 3, originals: int = 2) -> list[tuple[int, str]]:
    """Texts made up for the test: copies of one original or two related ones with words replaced, dropped, added or cut off."""
    rng = random.Random(seed)
    original = [f"w{rng.randrange(5000)}" for _ in range(150)]
    related = original[:110] + [f"v{rng.randrange(5000)}" for _ in range(40)]
    rows = []
    for doc in range(texts):
        text = list(original if doc % 5 or originals == 1 else related)
        for _ in range(rng.randrange(1, 9)):
            at = rng.randrange(len(text))
            text[at:at + rng.choice([0, 1, 1, 1, 2])] = [f"x{rng.randrange(1 << 30)}"] * rng.choice([0, 1, 1, 1])
        rows.append((doc, " ".join(text[:len(text) - rng.choice([0, 0, 0, 30])])))
    return rows


def smallest_reachable(rows: list[tuple[int, str]], percent: int) -> dict[int, int]:
    sets = []
    for _, text in rows:
        words = text.split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    found = list(range(len(rows)))

    def top(i: int) -> int:
        while found[i] != i:
            i = found[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                found[high] = low
    return {i: top(i) for i in range(len(rows))}


@pytest.mark.parametrize("percent", [75, 60])
def test_groups_equal_brute_force(spark, percent):
    rows = edited_copies(250, seed=percent)
    out = similar_texts.link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), percent)
    assert {r["doc_id"]: r["component_id"] for r in out.collect()} == smallest_reachable(rows, percent)


def test_a_group_is_not_paired_in_full(spark, monkeypatch):
    rows = edited_copies(400, originals=1)
    met = []

    def counted(pairs, percent, candidates=similar_texts._candidates):
        met.append(pairs.count())
        return candidates(pairs, percent)

    def saved(df, name, save=similar_texts.save_table):
        table, place = save(df, name)
        if name == "candidates":
            met.append(table.count())
        return table, place

    monkeypatch.setattr(similar_texts, "_candidates", counted)
    monkeypatch.setattr(similar_texts, "save_table", saved)
    similar_texts.link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum(met) < 100 * len(rows), met
