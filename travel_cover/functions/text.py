"""Text normalisation expressions.

White space means what Unicode calls white space (blanks, tabs, line breaks,
no-break and other wide spaces). Folding for matching people and places uses
Spark's ICU collation UNICODE_CI_AI, which ignores case and accents and
equates composed with decomposed forms (so 'Đỗ' equals 'do').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls \t\n\v\f\r and \x1c-\x1f, NEL, and the
# space, line and paragraph separators (Z categories).
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
# The same characters listed out, for trimming without a regular expression.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space; inner text is untouched."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """Null, or empty after stripping white space."""
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def squeeze_ws(c: Column) -> Column:
    """Strip, then collapse every inner run of white space to one blank."""
    return F.regexp_replace(strip_ws(c), rf"{_WS}+", " ")


def fold(c: Column) -> Column:
    """Matching key for names and places: squeezed white space, then equal
    under case, accent and composition differences."""
    return F.collate(squeeze_ws(c), "UNICODE_CI_AI")


def key_fold(c: Column) -> Column:
    """Key equality of the stored schema: ignores case, accents and
    trailing blanks ('Ân ' equals 'an')."""
    return F.collate(c, "UNICODE_CI_AI_RTRIM")


def digits_only(c: Column) -> Column:
    """Every non-digit removed, as phones are compared."""
    return F.regexp_replace(c, r"[^0-9]", "")


def code_points(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(c)
