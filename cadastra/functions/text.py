"""Column expressions that standardize registry text and codes.

Every helper takes and returns a ``Column`` built only from Spark's
built-in functions, so the expressions stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``strip_spaces``: the Unicode space separators
# (ordinary space, no-break space and the typographic spaces). Tabs and
# line breaks are not spaces; ``clean_text`` folds those first.
SPACE_CHARS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)

# Runs of these characters collapse to one space in free text.
WHITESPACE_RUN = r"[ \t\n\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Strip spaces, then turn the empty string into NULL."""
    s = strip_spaces(c)
    return F.when(s != F.lit(""), s)


def upper_by_letter(c: Column | str) -> Column:
    """Upper-case letter by letter: one whose upper case takes several letters,
    like the sharp s, stays as it is, so the length never changes."""
    s = _col(c)
    letters = F.transform(F.split(s, ""), lambda x: F.when(F.length(F.upper(x)) == 1, F.upper(x)).otherwise(x))
    return F.when(F.length(F.upper(s)) == F.length(s), F.upper(s)).otherwise(F.array_join(letters, ""))


def clean_text(c: Column | str) -> Column:
    """Fold whitespace runs to one space, strip, upper-case; empty is NULL.

    Accented letters are kept (upper-cased one for one).
    """
    folded = F.regexp_replace(_col(c), WHITESPACE_RUN, " ")
    s = upper_by_letter(strip_spaces(folded))
    return F.when(s != F.lit(""), s)


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values keep their first
    ``width`` characters. Apply after ``blank_to_null`` so that a blank
    code stays NULL instead of becoming all zeros."""
    return F.lpad(_col(c), width, "0")


def keep_digits(c: Column | str) -> Column:
    """Remove every non-digit character; the result may be ''."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def compose_key(parts: list[tuple[Column | str, int]]) -> Column:
    """Concatenate stripped, zero-padded parts; NULL if any part is NULL."""
    return F.concat(*[pad_code(strip_spaces(p), w) for p, w in parts])


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or holds only spaces."""
    s = strip_spaces(c)
    return s.isNull() | (s == F.lit(""))
