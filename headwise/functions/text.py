"""Column expressions for the text rules of the labelling job.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 18 text values that a pandas CSV reader turns into a missing value by default.
# A title or content equal to one of them (exactly, case-sensitive, untrimmed) counts as absent.
NULL_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Python's str.strip() white space, as a Java regex character class. U+200B is not in it.
WHITESPACE_CLASS = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is null, empty text or one of the reader's null tokens."""
    c = col_of(c)
    return c.isNull() | (c == F.lit("")) | c.isin(*NULL_TOKENS)


def is_present(c: str | Column) -> Column:
    return ~is_missing(c)


def null_if_missing(c: str | Column) -> Column:
    """The value itself, or null when it is missing by the reader's rules."""
    c = col_of(c)
    return F.when(is_present(c), c)


def strip_unicode(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space, as Python's str.strip() does."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def hex_md5(c: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a string column."""
    return F.md5(F.encode(col_of(c), "UTF-8"))
