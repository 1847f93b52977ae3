"""Column expressions for text: white space, trimming, masking and tokens.

Log text is Unicode. Java's default ``\\s`` and ``trim`` only know ASCII white space, so these
expressions spell out the Unicode classes the log grammar needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One white-space character: the Unicode White_Space property plus the ASCII separators 0x1C-0x1F,
#: which Python's ``str.isspace`` (and so the log format's producers) also treat as white space.
WS = r"[\p{IsWhite_Space}\x1c-\x1f]"

#: A number inside a message: optional sign, decimal digits (any script), optional fraction.
NUMBER_PATTERN = r"[-+]?\p{Nd}+(?:\.\p{Nd}+)?"

#: A token: a maximal run of two or more word characters (letters, digits of any kind, underscore).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def drop_one_trailing_cr(col: Column) -> Column:
    """Remove exactly one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(col, r"\r\z", "")


def mask_numbers(col: Column) -> Column:
    """Lower-case a message and replace every number by ``<num>``.

    Messages that differ only in their numbers map to the same template.
    """
    return F.regexp_replace(F.lower(col), NUMBER_PATTERN, "<num>")


def tokens(col: Column) -> Column:
    """Tokens of a (masked) message, in order."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def terms(col: Column) -> Column:
    """Unigrams followed by bigrams (adjacent tokens joined by one space)."""
    toks = tokens(col)
    bigrams = F.transform(
        F.sequence(F.lit(2), F.size(toks)),
        lambda i: F.concat_ws(" ", F.element_at(toks, i - 1), F.element_at(toks, i)),
    )
    return F.when(F.size(toks) >= 2, F.concat(toks, bigrams)).otherwise(toks)
