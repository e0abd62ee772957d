"""Text expressions with Unicode-aware white space and letter-run title case.

Spark's ``trim`` only removes ASCII spaces and Java's ``\\s`` misses the no-break space, so every
pattern here runs with the ``(?U)`` flag, where ``\\s`` is the Unicode White_Space property.
``initcap`` capitalises only after spaces; :func:`title_case` capitalises the first letter of every
run of letters, so ``o'neil`` becomes ``O'Neil`` and ``lee-park`` becomes ``Lee-Park``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"(?U)\s"

# The Unicode White_Space characters, the set ``(?U)\s`` matches: tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Most values match one of these patterns, which settle in one short scan that the steps below would change nothing
# or can be simpler. Their quantifiers never give back what they took, so long texts need no stack.
# ASCII text whose runs of letters are a capital and small letters.
_TITLED = r"^(?:[A-Z][a-z]*+(?![A-Z])|[ -@\[-`{-~]++)*+\z"
# ASCII text whose runs of letters stand at its start or after a space, where ``initcap`` looks for them.
_SPACED_WORDS = r"^(?: ++|[A-Za-z]++|[!-@\[-`{-~]++(?![A-Za-z]))*+\z"


# White space that ASCII text may hold besides single spaces between words.
_ASCII_STRAYS = ("  ", "\t", "\n", "\x0b", "\x0c", "\r")


def _tidy(c: Column) -> Column:
    """Whether text is ASCII with only single spaces inside: byte searches, which cost far less than a pattern."""
    strays = [c.startswith(" "), c.endswith(" "), *[c.contains(s) for s in _ASCII_STRAYS]]
    return (F.octet_length(c) == F.length(c)) & ~reduce(or_, strays)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def collapse_whitespace(c: Column) -> Column:
    """Replace every run of two or more white-space characters by one space."""
    return F.regexp_replace(c, r"(?U)\s{2,}", " ")


def normalize_whitespace(c: Column) -> Column:
    """Strip edge white space, then collapse inner runs; applying it twice changes nothing."""
    return F.when(_tidy(c), c).otherwise(collapse_whitespace(strip_whitespace(c)))


def has_edge_whitespace(c: Column) -> Column:
    """True when the text starts or ends with white space (null for null)."""
    return F.when(_tidy(c), F.lit(False)).otherwise(F.length(strip_whitespace(c)) != F.length(c))


def has_multiple_whitespace(c: Column) -> Column:
    """True when the text holds two consecutive white-space characters (null for null)."""
    return F.when(_tidy(c), F.lit(False)).otherwise(c.rlike(r"(?U)\s\s"))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    The text is split into alternating runs of letters and non-letters; each run gets
    ``upper(first) || lower(rest)``, which leaves non-letter runs unchanged. Most values need less: they
    are in title case already, or ``initcap`` gives the same result. ``c`` should be a plain column, as
    it is read several times.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda s: F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
    )
    return F.when(c.rlike(_TITLED), c).when(c.rlike(_SPACED_WORDS), F.initcap(c)).otherwise(F.array_join(cased, ""))


def not_title_case(c: Column) -> Column:
    """True when :func:`title_case` would change the text (null for null)."""
    return F.when(c.rlike(_TITLED), F.lit(False)).otherwise(c != title_case(c))
