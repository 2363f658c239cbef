"""Text column expressions that behave like Python's ``str`` methods.

Spark's ``trim`` removes only the space character and Java's ``\\s`` misses
U+001C to U+001F, while the cleaning rules are defined on Python's notion of
whitespace (29 code points). These helpers keep everything as built-in,
codegen-friendly expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that Python's str.isspace() accepts, in code point order.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class.
WS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Python's \d on str patterns: any Unicode decimal digit.
DIGIT = "\\p{Nd}"


def py_strip(col: Column) -> Column:
    """``str.strip()``: remove Python whitespace at both ends."""
    return F.btrim(col, F.lit(PY_WHITESPACE))


def title_case(col: Column) -> Column:
    """``str.title()`` on letter runs: each run of letters gets an upper-case
    first letter and a lower-case rest (``tex-mex`` gives ``Tex-Mex``)."""
    pieces = F.regexp_extract_all(col, F.lit("(\\p{L}+|\\P{L}+)"), 1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
