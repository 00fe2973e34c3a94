"""Identify languages by cross-parsing entropy.

A text is parsed against a language's sample text: each phrase is the longest
string that also occurs in the sample, and the next phrase starts after it.
The closer the languages, the longer the phrases; the language that needs the
fewest phrases per character wins.

A suffix automaton of the sample holds all of its substrings, so the parse
takes one step per character: where the automaton has no transition, the phrase
ends and a new one starts with that character.  Every letter of the samples is
a symbol of its own, in any script; as few states have many transitions, their
rows are laid over each other in one table.  Many stretches of text take their
steps together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphtables.llm.textarrays import byte_slices

#: Symbols 0 and 1 are any non-letter and any letter the samples lack.
FIRST_LETTER = 2
#: Long texts are parsed in stretches of so many characters, all counted.
STRETCH = 512


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                twin = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = twin
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = twin
                    at = link[at]
        last = new
    return moves


def overlaid_rows(moves: list[dict[int, int]]) -> list[int]:
    """A start for each state, all different, such that no two transitions have
    the same sum of start and symbol."""
    starts, taken, at = [0] * len(moves), set(), 0
    for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
        while not taken.isdisjoint([at + symbol for symbol in moves[state]]):
            at += 1
        starts[state] = at
        taken.update([at + symbol for symbol in moves[state]])
        at += 1
    return starts


@dataclass
class LanguageModel:
    """Languages in order, with the joint table of their automata.

    A state is known by the start of its row.  The entry at start plus symbol
    holds the state it belongs to (upper 32 bits) and the next state (lower 32).
    ``starts`` has each language's first state, ``restarts`` the state after the
    first character of a phrase, and ``symbols`` the symbol of each code point.
    """

    languages: list[str]
    table: np.ndarray
    starts: np.ndarray
    restarts: np.ndarray
    symbols: np.ndarray


def letter_symbols(samples: list[str]) -> tuple[np.ndarray, int]:
    """The symbol of each code point, and how many symbols there are.  Upper and
    lower case of a letter are one symbol."""
    def small(c: str) -> str:
        return c.lower() if len(c.lower()) == 1 else c

    letters = {c for sample in samples for c in set(sample) if c.isalpha()}
    places = {c: n for n, c in enumerate(sorted(set(map(small, letters))), FIRST_LETTER)}
    symbols = np.array([chr(i).isalpha() for i in range(0x110000)], np.int32)
    for c in letters.union(places, map(str.upper, places)):
        if len(c) == 1 and small(c) in places:
            symbols[ord(c)] = places[small(c)]
    return symbols, FIRST_LETTER + len(places)


def build_model(samples: dict[str, str]) -> LanguageModel:
    """A model from one sample text per language."""
    names = sorted(samples)
    symbols, width = letter_symbols(list(samples.values()))
    tables, starts, restarts, base = [], [], np.zeros((len(names), width), np.int64), 0
    for n, name in enumerate(names):
        moves = suffix_automaton(symbols[np.frombuffer(samples[name].encode("utf-32-le"), np.uint32)])
        rows = np.array(overlaid_rows(moves), np.int64) + base
        state, symbol, target = np.array([(i, c, t) for i, out in enumerate(moves) for c, t in out.items()], np.int64).T
        table = np.full(rows.max() - base + width, -1, np.int64)
        table[rows[state] - base + symbol] = rows[state] << 32 | rows[target]
        restarts[n] = rows[0]
        restarts[n, symbol[state == 0]] = rows[target[state == 0]]
        tables.append(table)
        starts.append(rows[0])
        base += len(table)
    table = np.concatenate(tables) if tables else np.zeros(0, np.int64)
    return LanguageModel(names, table, np.array(starts, np.int64), restarts, symbols)


def train_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 100,
                    sample_chars: int = 30_000) -> LanguageModel:
    """Learn from about ``sample_docs`` different texts of each language, and at
    least one, drawn by a hash of the text, as far as they come to
    ``sample_chars`` characters (the text that passes this mark is the last)."""
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().where("text != ''")
    draw = F.xxhash64("text")
    place = F.shiftrightunsigned(draw, 11) * F.lit(2.0 ** -53)  # evenly spread from 0 to 1
    found = (docs.select("lang", place.alias("place")).distinct()
             .groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).collect())
    if not found:
        return build_model({})
    upto = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], max(r["first"], min(1.0, sample_docs / r["n"])))])
    drawn = docs.where(place <= upto[F.col("lang")])
    samples: dict[str, str] = {}
    for row in drawn.distinct().orderBy("lang", draw).toLocalIterator():
        if len(samples.get(row["lang"], "")) < sample_chars:
            samples[row["lang"]] = samples.get(row["lang"], "") + row["text"] + "\n"
    return build_model(samples)


def phrases(symbols: np.ndarray, cuts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each language needs for each text; texts lie between ``cuts``."""
    lengths = np.diff(cuts)
    parts = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(lengths)), parts)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH + cuts[owner]
    size = np.minimum(STRETCH, cuts[owner + 1] - start)
    order = np.argsort(-size, kind="stable")
    start, size, owner = start[order], size[order], owner[order]
    active = np.searchsorted(-size, -np.arange(STRETCH), "left")  # stretches longer than each step
    state = np.repeat(model.starts[:, None], len(start), axis=1)
    ends = np.zeros(state.shape, np.int32)
    for step in range(int(size[0]) if len(size) else 0):
        n = active[step]
        symbol, now = symbols[start[:n] + step], state[:, :n]
        entry = model.table[now + symbol]
        ended = entry >> 32 != now
        state[:, :n] = np.where(ended, model.restarts[:, symbol], entry & 0xFFFFFFFF)
        ends[:, :n] += ended
    return np.stack([np.bincount(owner, e + 1, minlength=len(lengths)) for e in ends])


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``score`` is the winner's share when languages are weighted by
    ``exp(-100 * phrases per character)``.  A null text, one without letters,
    and any text when nothing was learned get ``und`` and 0.  Of languages with
    equally many phrases the first by name wins.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in byte_slices(batch, 1):
                points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
                before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                cuts, symbols = before[offsets], model.symbols[points]
                letters = np.diff(np.concatenate([[0], np.cumsum(symbols > 0)])[cuts])
                known = letters > 0
                if model.languages:
                    rate = phrases(symbols, cuts, model) / np.maximum(np.diff(cuts), 1)
                    best = rate.argmin(0)
                    score = 1 / np.exp(-100 * (rate - rate.min(0))).sum(0)
                    names = [model.languages[b] if k else "und" for b, k in zip(best, known)]
                else:
                    names, score = ["und"] * len(letters), np.zeros(len(letters))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start:rows.stop], pa.array(names, pa.string()), pa.array(score * known)],
                    ["doc_id", "lang_pred", "score"])

    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return ids.mapInArrow(identify, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
