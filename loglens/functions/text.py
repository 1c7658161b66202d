"""Tokenizers of the text jobs, as column expressions over a string column.

Four rules are offered, and they give different counts on purpose:

* ``whitespace``: maximal runs of non-white-space characters; case and
  punctuation kept.
* ``space``: split at every single space U+0020, keeping empty tokens.
* ``word``: maximal runs of Unicode letters, decimal digits and underscore;
  everything else separates words ("don't" gives "don" and "t").
* ``ascii``: delete every character that is neither an ASCII letter nor white
  space, lower-case, split at white space ("don't" gives "dont").

White space is Unicode white space as Python's ``str.isspace`` defines it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.patterns import UWS, UWS_CHARS

WORD = r"[\p{L}\p{Nd}_]+"
PROPER_NOUN = r"^\p{Lu}\p{Ll}+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(_c(col), F.lit(UWS_CHARS))


def whitespace_tokens(col: Column | str) -> Column:
    # Most characters are visible ASCII, which the look-ahead passes over at once.
    return F.array_remove(F.split(_c(col), f"(?![!-~]){UWS}"), "")


def space_tokens(col: Column | str) -> Column:
    return F.split(_c(col), " ", -1)


def word_tokens(col: Column | str) -> Column:
    return F.regexp_extract_all(_c(col), F.lit(f"({WORD})"), 1)


def ascii_tokens(col: Column | str) -> Column:
    kept = F.regexp_replace(_c(col), F.lit(f"[^A-Za-z{UWS[1:-1]}]"), F.lit(""))
    return F.regexp_extract_all(F.lower(kept), F.lit("([a-z]+)"), 1)


TOKENIZERS = {
    "whitespace": whitespace_tokens,
    "space": space_tokens,
    "word": word_tokens,
    "ascii": ascii_tokens,
}


def tokens(col: Column | str, tokenizer: str) -> Column:
    return TOKENIZERS[tokenizer](col)
