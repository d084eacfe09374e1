"""Keyword matching on product names.

A text's tokens are its lower-cased maximal runs of Unicode letters or digits,
each CJK ideograph being a token of its own.  Two texts match when they share a
token.  Highlighting wraps every run whose token is shared in ``<em>``, keeping
its original case.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions (evaluated inside Spark).
_RUN = r"[\p{L}\p{Nd}&&[^\p{IsIdeographic}]]"
TOKEN_PATTERN = r"\p{IsIdeographic}|" + _RUN + "+"

# The same tokeniser for parameters handled on the client side.
_PY_TOKEN = regex.compile(r"\p{Ideographic}|[[\p{L}\p{Nd}]--\p{Ideographic}]+", regex.V1)


def tokens(text: Column) -> Column:
    """Array of a text's tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def keyword_tokens(keyword: str) -> list[str]:
    """Tokens of a search parameter, distinct, in order of first appearance."""
    seen: list[str] = []
    for tok in _PY_TOKEN.findall(keyword.lower()):
        if tok not in seen:
            seen.append(tok)
    return seen


def matches_keyword(text: Column, keyword: str) -> Column:
    """True when ``text`` shares at least one token with ``keyword``."""
    toks = keyword_tokens(keyword)
    if not toks:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(tokens(text), F.array(*[F.lit(t) for t in toks])), F.lit(False))


def highlight(text: Column, keyword: str, open_tag: str = "<em>", close_tag: str = "</em>") -> Column:
    """``text`` with every run whose token is one of the keyword's wrapped in tags."""
    toks = keyword_tokens(keyword)
    if not toks:
        return text
    ideo = [t for t in toks if _PY_TOKEN.fullmatch(t) and regex.fullmatch(r"\p{Ideographic}", t)]
    words = [t for t in toks if t not in ideo]
    alts = []
    if words:
        alts.append(r"(?<!" + _RUN + r")(?:" + "|".join(regex.escape(w) for w in words) + r")(?!" + _RUN + r")")
    if ideo:
        alts.append("(?:" + "|".join(regex.escape(c) for c in ideo) + ")")
    pattern = "(?iu)(" + "|".join(alts) + ")"
    return F.regexp_replace(text, F.lit(pattern), F.lit(open_tag + "$1" + close_tag))
