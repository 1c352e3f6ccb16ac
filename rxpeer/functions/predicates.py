"""Row predicates on BNF codes and hierarchy levels."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

HIERARCHY_LEVELS = ("bnf_chapter", "bnf_section", "bnf_paragraph", "bnf_subparagraph")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with_any(code: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the code starts with any prefix; false (never null) for a null code.

    Repeated prefixes collapse, so a row counts once however many match. An OR
    of startswith terms is pushed into the Parquet scan, unlike rlike.
    """
    c = _col(code)
    unique = sorted(set(prefixes))
    if not unique:
        return F.lit(False)
    return c.isNotNull() & reduce(or_, [c.startswith(p) for p in unique])


def hierarchy_is(levels: tuple[int, ...]) -> Column:
    """Equality on the first len(levels) BNF hierarchy levels, joined by AND."""
    terms = [F.col(name) == F.lit(v) for name, v in zip(HIERARCHY_LEVELS, levels)]
    return reduce(lambda a, b: a & b, terms) if terms else F.lit(True)
