"""Name, salutation and street-address text rules.

Text is used exactly as stored unless a function says otherwise: no trimming,
case change or Unicode normalisation.  Any null part of a concatenation makes
the result null (``concat``, not ``concat_ws``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; null when either part is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def addressing_title(title: Column | str, last: Column | str) -> Column:
    """Salutation: ``'Dear ' + last`` for a null title, else ``title + '. ' + last``.

    The dot is always appended, so a stored ``Mr.`` gives ``Mr.. Name``; an empty
    title is not null and gives ``. Name``.  Use :func:`clean_title` first to
    avoid the doubled dot.
    """
    t = _c(title)
    return (
        F.when(t.isNull(), F.concat(F.lit("Dear "), _c(last)))
        .otherwise(F.concat(t, F.lit(". "), _c(last)))
    )


def clean_title(title: Column | str) -> Column:
    """Title with surrounding white space and all trailing dots removed, also where they alternate.

    Null, or empty after cleaning, gives null.  Case is kept as stored.
    """
    cleaned = F.regexp_replace(_c(title), r"^\s+|[\s.]+$", "")
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def split_first_space(line: Column | str) -> tuple[Column, Column]:
    """Split at the first U+0020 space: (text before it, text after it).

    A leading space gives an empty first part.  With no space the first part is
    null and the second is the whole line.  Other white space does not split,
    and positions count Unicode characters.
    """
    s = _c(line)
    pos = F.instr(s, " ")
    before = F.when(pos > 0, F.substr(s, F.lit(1), pos - 1))
    after = F.when(pos > 0, F.substr(s, pos + 1)).otherwise(s)
    return before, after
