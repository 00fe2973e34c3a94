"""Find personal data in texts: patterns propose spans, validators confirm them,
nearby words adjust the score.

All work is done by Spark's own expressions.  A pattern's matches and the
stretches between them come from ``regexp_extract_all`` and ``split`` with the
same pattern, so positions are running sums of their lengths; no text is
scanned per match.

The patterns are possessive and start only where a run of their first
characters starts (or where the last match ended).  They match what the plain
forms in the comments match, without backtracking over very long runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of an international account number, without spaces, in each country.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
#: Kinds in their order within equal starts, each with its pattern.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # a country's letters, two check digits, then as many letters or digits as it uses, in groups or not
    "iban": r"(?<![A-Za-z0-9])(?:" + "|".join(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])",
}
#: A text without this character sequence or class cannot hold the kind.
NEEDS = {"email": "@", "phone": "+"}
#: Score of a confirmed span, before its context is looked at.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
#: Words that make a kind likelier when they stand shortly before the span.
CONTEXT = {
    "email": "mail|contact|write|reach",
    "ip": "ip|address|host|server",
    "card": "card|credit|visa|payment|pay",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.1

_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number passes the mod-97 check (remainder 1)."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _ip_valid(value: Column) -> Column:
    def small(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+", "")
        return (F.length(number) <= 3) & (F.concat(F.lit("0"), F.substring(number, 1, 3)).cast("int") <= 255)

    return F.forall(F.split(value, "[.]"), small)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return _ip_valid(value)
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & luhn_valid(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        return mod97_valid(value)
    return F.lit(True)


def _spans(text: Column, rank: int, kind: str) -> Column:
    """Confirmed spans of one kind, in text order."""
    none = F.array().cast(f"array<{_SPAN}>")
    hits = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)
    pairs = F.zip_with(hits, gaps, lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        near = F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{CONTEXT[kind]})")
        score = F.lit(SCORES[kind]) + F.when(near, CONTEXT_GAIN).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["hit"].alias("value"), score.alias("score")).cast(_SPAN)
        keep = pair["hit"].isNotNull() & _valid(kind, pair["hit"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"),
                        F.when(keep, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    found = F.aggregate(pairs, start, step, lambda state: state["found"])
    possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]")
    return F.when(possible, found).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``personal_data``: an array of
    ``start, rank, end, kind, value, score`` ordered by start, then kind.

    Positions are code points from 0, ``end`` exclusive.  Matches of one kind
    never overlap; those of different kinds may.  A match that its validator
    refuses is dropped.  A null or empty text gives an empty array; repeated
    rows are treated alike; a column named ``personal_data`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = [_spans(body, rank, kind) for rank, kind in enumerate(PATTERNS)]
    return docs.withColumn("personal_data", F.array_sort(F.concat(*found)))
