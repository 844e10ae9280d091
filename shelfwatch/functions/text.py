"""Text helpers shared by the parsing and classification expressions.

All of them are native column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as product labels use it: every Unicode white-space character
# (the no-break space included) plus the four ASCII separators \x1c-\x1f, which
# a plain text ``strip`` also removes. For use inside a character class.
WS = r"\s\x1c-\x1f"

_STRIP_PATTERN = rf"(?U)^[{WS}]+|[{WS}]+\z"
_ALL_WS_PATTERN = rf"(?U)[{WS}]+"


def strip(col: Column) -> Column:
    """Remove surrounding white space, no-break space included.

    Spark's ``trim`` only removes the ASCII space, so labels padded with tabs
    or no-break spaces need this instead.
    """
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def remove_white_space(col: Column) -> Column:
    """Remove every white-space character anywhere in the text."""
    return F.regexp_replace(col, _ALL_WS_PATTERN, "")


def non_empty(col: Column) -> Column:
    """True when the text is neither NULL nor empty (white space alone counts)."""
    return F.coalesce(F.length(col) > 0, F.lit(False))


def contains_any(text: Column, words: tuple[str, ...]) -> Column:
    """True when ``text`` contains one of ``words`` as a substring."""
    cond = None
    for word in words:
        c = text.contains(word)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(False)


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """The group of the leftmost regex match, or NULL when there is none.

    Like the other helpers, it references its input once, so nesting
    helpers never multiplies regex evaluations when Spark inlines them.
    """
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
