"""Cutting a measure's rows out of the prescribing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.functions.dates import month_after, month_date
from rxpeer.functions.predicates import hierarchy_is
from rxpeer.schemas import EXTRACT_COLUMNS
from rxpeer.spec import MeasureSpec


def with_month_date(facts: DataFrame) -> DataFrame:
    """Add `date`, the first day of the row's month (null when it has none)."""
    return facts.withColumn("date", month_date())


def dated(facts: DataFrame) -> DataFrame:
    """Rows that have a valid month, with their `date` added."""
    return with_month_date(facts).filter(F.col("date").isNotNull())


def extract(facts: DataFrame, spec: MeasureSpec) -> DataFrame:
    """The spec's hierarchy slice from the month after its cut-off, one row per fact row.

    The hierarchy, name and date filters are plain comparisons on stored
    columns and reach the Parquet scan; published_at is dropped, `date` added.
    """
    cond = hierarchy_is(spec.hierarchy) & month_after(spec.extract_after)
    if spec.name_contains is not None:
        cond = cond & F.col("vmp_nm").contains(spec.name_contains)
    out = facts.filter(cond).withColumn("date", month_date())
    if spec.clean_branded_sentinel:
        out = out.withColumn("amp_nm", F.nullif(F.col("amp_nm"), F.lit("NULL")))
    return out.select(*EXTRACT_COLUMNS)
