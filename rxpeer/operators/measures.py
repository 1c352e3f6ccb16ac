"""Practice-month ratio measures and the register join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpeer.functions.aggregates import strict_sum_where
from rxpeer.functions.arithmetic import percent_share
from rxpeer.functions.predicates import starts_with_any
from rxpeer.schemas import PRACTICE_MEASURE_COLUMNS, REGISTER_LABELS
from rxpeer.spec import MeasureSpec


def numerator_predicate(spec: MeasureSpec) -> Column:
    return starts_with_any("bnf_code", spec.numerator_prefixes)


def denominator_predicate(spec: MeasureSpec) -> Column:
    if spec.denominator_prefixes is None:
        return F.lit(True)
    return starts_with_any("bnf_code", spec.denominator_prefixes)


def component_sums(num: Column, den: Column) -> list[Column]:
    """The four measure components as conditional strict sums over one group."""
    return [
        strict_sum_where(num, "total_items").alias("numerator_items"),
        strict_sum_where(den, "total_items").alias("denominator_items"),
        strict_sum_where(num, "actual_cost").alias("numerator_spend"),
        strict_sum_where(den, "actual_cost").alias("denominator_spend"),
    ]


def with_measure(df: DataFrame, name: str = "measure") -> DataFrame:
    """Add the item share 100 × numerator_items / denominator_items."""
    return df.withColumn(name, percent_share("numerator_items", "denominator_items"))


def practice_measure(extract_df: DataFrame, spec: MeasureSpec) -> DataFrame:
    """One row per (practice, date) of the extract with the four sums and the item share.

    A single hash aggregate with map-side partial sums: a practice holding a
    large share of the rows is combined within each task before the shuffle.
    """
    agg = extract_df.groupBy("practice", "date").agg(
        *component_sums(numerator_predicate(spec), denominator_predicate(spec)))
    return with_measure(agg).select(*PRACTICE_MEASURE_COLUMNS)


def register_labels(practices_df: DataFrame) -> DataFrame:
    """The register columns a measure is labelled with, keyed by PracNo."""
    return practices_df.select("PracNo", *REGISTER_LABELS)


def with_register(measure_df: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Inner join on practice = PracNo, adding PracticeName, Address1 and LCG.

    Unmatched rows on either side are dropped. The register holds one row per
    practice, so the join never multiplies rows; Spark broadcasts it when its
    size is below the broadcast threshold and shuffles both sides otherwise.
    """
    reg = register_labels(practices_df)
    joined = measure_df.join(reg, measure_df["practice"] == reg["PracNo"], "inner")
    return joined.select(*[measure_df[c] for c in measure_df.columns],
                         *[reg[c] for c in REGISTER_LABELS])
