"""Measure definitions.

A ratio measure counts, per practice and month, the items and spend of
numerator presentations against denominator presentations. What differs
between measures is frozen in a MeasureSpec: the hierarchy slice the extract
takes, an optional generic-name filter, the cut-off dates and the code
prefixes of each side.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass


@dataclass(frozen=True)
class MeasureSpec:
    """One named ratio measure.

    hierarchy: (chapter, section, paragraph, subparagraph) levels that an
        extract row must equal, as many as given.
    name_contains: case-sensitive text the generic name (vmp_nm) must hold.
    clean_branded_sentinel: turn the text 'NULL' in amp_nm into a null.
    numerator_prefixes: a row is a numerator row when its code starts with
        any of these.
    denominator_prefixes: likewise for the denominator; None means every
        extract row is a denominator row.
    extract_after: the extract keeps months strictly after this date.
    trend_since: trends and regional roll-ups keep months from this date.
    unit_cost_since: the unit-cost table keeps months from this date.
    """

    name: str
    hierarchy: tuple[int, ...]
    numerator_prefixes: tuple[str, ...]
    denominator_prefixes: tuple[str, ...] | None
    name_contains: str | None = None
    clean_branded_sentinel: bool = False
    extract_after: datetime.date = datetime.date(2013, 5, 1)
    trend_since: datetime.date = datetime.date(2013, 7, 1)
    unit_cost_since: datetime.date = datetime.date(2016, 1, 1)


# Stem shared by every high-cost statin prefix (chapter 2, section 12).
STATIN_STEM = "0212000"

# High-cost statin suffixes, the coded list. Two are nine characters long
# and match no 15-character code, and B0AAADAD picks the 80mg tablet where
# the documented list has the 60mg one (B0AAAPAP).
STATIN_HIGH_COST_CODED = (
    "AA", "ACBB", "B0BB", "M0BB", "ACAAA", "B0AAAALAL", "B0AAAMAM", "B0AAAANAN",
    "B0AAADAD", "M0AAADAD", "M0BC", "X0BB", "Y0AAAKAK", "Y0AAALAL", "Y0BB",
)

# High-cost statin suffixes, the documented list.
STATIN_HIGH_COST_DOCUMENTED = (
    "AA", "ACBB", "B0BB", "M0BB", "ACAAA", "B0AAALAL", "B0AAAMAM", "B0AAANAN",
    "B0AAAPAP", "M0AAADAD", "M0BC", "X0BB", "Y0AAAKAK", "Y0AAALAL", "Y0BB",
)


def statin_prefixes(suffixes: tuple[str, ...]) -> tuple[str, ...]:
    """Full code prefixes: the statin stem followed by each suffix."""
    return tuple(STATIN_STEM + s for s in suffixes)


DESOGESTREL = MeasureSpec(
    name="desogestrel",
    hierarchy=(7, 3, 2, 1),
    numerator_prefixes=("0703021Q0BB",),      # the brand Cerazette
    denominator_prefixes=("0703021Q0",),      # any desogestrel
)

STATIN = MeasureSpec(
    name="statin",
    hierarchy=(2, 12),
    name_contains="statin",
    clean_branded_sentinel=True,
    numerator_prefixes=statin_prefixes(STATIN_HIGH_COST_CODED),
    denominator_prefixes=None,
)

STATIN_DOCUMENTED = MeasureSpec(
    name="statin_documented",
    hierarchy=(2, 12),
    name_contains="statin",
    clean_branded_sentinel=True,
    numerator_prefixes=statin_prefixes(STATIN_HIGH_COST_DOCUMENTED),
    denominator_prefixes=None,
)

# High-cost share over every lipid-regulating code rather than every row.
STATIN_SECTION = MeasureSpec(
    name="statin_section",
    hierarchy=(2, 12),
    name_contains="statin",
    clean_branded_sentinel=True,
    numerator_prefixes=statin_prefixes(STATIN_HIGH_COST_CODED),
    denominator_prefixes=("0212",),
)

# Region names of the register, and the order their panels are written in.
REGIONS = ("Belfast", "Southern", "South Eastern", "Northern", "Western")
