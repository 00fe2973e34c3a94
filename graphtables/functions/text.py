"""Text helpers written with Spark's built-in functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest signed 64-bit integer, as text, for range checks of digit strings.
INT64_MAX_TEXT = "9223372036854775807"


def is_int64_digits(c: Column) -> Column:
    """True when ``c`` is a plain ASCII decimal digit string that fits a signed
    64-bit integer (leading zeros allowed).  Never NULL for non-NULL input."""
    digits = c.rlike(r"^[0-9]+\z")
    stripped = F.regexp_replace(c, "^0+(?=[0-9])", "")
    fits = (F.length(stripped) < len(INT64_MAX_TEXT)) | (
        (F.length(stripped) == len(INT64_MAX_TEXT)) & (stripped <= F.lit(INT64_MAX_TEXT)))
    return F.coalesce(digits & fits, F.lit(False))


def trim_chars(c: Column, chars: str) -> Column:
    """``c`` without leading and trailing characters from ``chars``."""
    cls = "".join("\\" + ch if ch in "\\]^-[" else ch for ch in chars)
    return F.regexp_replace(c, rf"^[{cls}]+|[{cls}]+\z", "")


def percent_encode(c: Column) -> Column:
    """Every UTF-8 byte other than ``A-Z a-z 0-9 - . _ ~`` as ``%XX`` (upper-case hex).

    Spark's ``url_encode`` follows HTML form encoding; this fixes its three
    differences: a space becomes ``%20`` (not ``+``), ``*`` is encoded and
    ``~`` is not.
    """
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def escape_literal(c: Column) -> Column:
    """An N-Triples string body: backslash, quote, newline and carriage return escaped."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


# Escapes of code points outside the basic plane come as one \\U or as a pair of \\u.
_PAIR = r"\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
_LONE = r"^(?:\\u|\\U0000)[Dd][89A-Fa-f]"
_WIDE = r"^\\U(?:0000|000[1-9A-Fa-f]|0010)[0-9A-Fa-f]{4}\z"
# Escape sequences of N-Triples string literals and what they stand for.
_SIMPLE_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def unescape_literal(c: Column) -> Column:
    """Resolve ``\\t \\b \\n \\r \\f \\" \\' \\\\``, ``\\uXXXX`` and ``\\UXXXXXXXX`` in one pass.

    The text is cut into escape sequences and runs of other characters, each
    piece is mapped, and the pieces are joined again; text without a
    backslash is returned unchanged without being cut.  An escape that names no
    character (half of a surrogate pair, a number above 10FFFF) gives U+FFFD.
    """
    pieces = F.regexp_extract_all(
        c, F.lit("(" + _PAIR + r"|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\.|[^\\]+|\\)"), 1)

    def piece(p: Column) -> Column:
        out = F.when(p.startswith("\\u") & (F.length(p) == 12),
                     F.decode(F.unhex(F.concat(F.substring(p, 3, 4), F.substring(p, 9, 4))), "UTF-16BE"))
        out = out.when(p.rlike(_LONE), F.lit("\uFFFD"))
        out = out.when(p.startswith("\\u") & (F.length(p) == 6),
                       F.decode(F.unhex(F.substring(p, 3, 4)), "UTF-16BE"))
        out = out.when(p.rlike(_WIDE), F.decode(F.unhex(F.substring(p, 3, 8)), "UTF-32"))
        out = out.when(p.startswith("\\U") & (F.length(p) == 10), F.lit("\uFFFD"))
        for k, v in _SIMPLE_ESCAPES.items():
            out = out.when(p == F.lit("\\" + k), F.lit(v))
        return out.otherwise(p)

    resolved = F.array_join(F.transform(pieces, piece), "")
    return F.when(c.contains("\\"), resolved).otherwise(c)
