"""Measure jobs over a folder of input tables.

Each function takes (spark, tables_dir) and returns a lazy DataFrame: the
brand-share (desogestrel) and high-cost statin measures per practice-month,
their register-labelled form, trends, regional roll-ups, deciles and the
practice-versus-deciles panels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpeer.operators import benchmarks, costs, rollups
from rxpeer.operators.extract import extract
from rxpeer.operators.measures import practice_measure, with_register
from rxpeer.workspace import output_dir, reused
from rxpeer.schemas import REGISTERED_MEASURE_COLUMNS
from rxpeer.sources import tables
from rxpeer.sources.reports import write_and_read, write_csv_report
from rxpeer.spec import (
    DESOGESTREL, STATIN, STATIN_DOCUMENTED, STATIN_SECTION, MeasureSpec,
)


# ---------------------------------------------------------------- building blocks

def spec_extract(spark: SparkSession, tables_dir: str, spec: MeasureSpec) -> DataFrame:
    return extract(tables.prescribing(spark, tables_dir), spec)


def spec_practice_measure(spark: SparkSession, tables_dir: str, spec: MeasureSpec) -> DataFrame:
    return practice_measure(spec_extract(spark, tables_dir, spec), spec)


def spec_registered_measure(spark: SparkSession, tables_dir: str, spec: MeasureSpec) -> DataFrame:
    measure = spec_practice_measure(spark, tables_dir, spec)
    return with_register(measure, tables.practices(spark, tables_dir)).select(
        *REGISTERED_MEASURE_COLUMNS)


def spec_deciles(spark: SparkSession, tables_dir: str, spec: MeasureSpec) -> DataFrame:
    return benchmarks.deciles(spec_registered_measure(spark, tables_dir, spec))


def spec_panel(spark: SparkSession, tables_dir: str, spec: MeasureSpec,
               region: str | None, keep_region: bool = False) -> DataFrame:
    registered = reused(spec_registered_measure(spark, tables_dir, spec))
    return benchmarks.panel(registered, benchmarks.deciles(registered), region, keep_region)


def _written_extract(spark, tables_dir, spec, out_dir):
    path = os.path.join(output_dir(spark, f"{spec.name}_extract", out_dir, tables_dir), "extract")
    return write_and_read(spark, spec_extract(spark, tables_dir, spec), path)


# ---------------------------------------------------------------- extracts and unit costs

def desogestrel_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The progestogen-only contraceptive subparagraph from June 2013, written as a table."""
    return _written_extract(spark, tables_dir, DESOGESTREL, out_dir)


def statin_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statins from June 2013 with the branded-name sentinel cleaned, written as a table."""
    return _written_extract(spark, tables_dir, STATIN, out_dir)


def _unit_cost(spark, tables_dir):
    return costs.unit_cost(spec_extract(spark, tables_dir, STATIN), STATIN.unit_cost_since)


def statin_unit_cost(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cost per unit of each statin presentation from January 2016, also written as a CSV report."""
    table = _unit_cost(spark, tables_dir)
    report = os.path.join(output_dir(spark, "statin_unit_cost", out_dir, tables_dir), "report_csv")
    write_csv_report(table, report)
    return table


def statin_cost_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-cost rows labelled high-cost by the prefix list as coded."""
    return costs.classify(_unit_cost(spark, tables_dir), STATIN.numerator_prefixes)


def statin_cost_class_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-cost rows labelled high-cost by the prefix list as documented."""
    return costs.classify(_unit_cost(spark, tables_dir), STATIN_DOCUMENTED.numerator_prefixes)


def cost_class_price_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each prefix list's labels split the presentations cleanly by unit cost."""
    unit = _unit_cost(spark, tables_dir)
    return costs.price_consistency({
        "coded": costs.classify(unit, STATIN.numerator_prefixes),
        "documented": costs.classify(unit, STATIN_DOCUMENTED.numerator_prefixes),
    })


def code_list_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statin codes matched by each prefix of the coded and documented lists."""
    return costs.code_list_matches(tables.prescribing(spark, tables_dir), {
        "coded": STATIN.numerator_prefixes,
        "documented": STATIN_DOCUMENTED.numerator_prefixes,
    })


def statin_monthly_unit_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per unit of each statin presentation in every month."""
    return costs.monthly_unit_cost(spec_extract(spark, tables_dir, STATIN))


def unit_cost_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statin presentations whose unit cost moved more than 20% from the previous priced month."""
    return costs.price_changes(statin_monthly_unit_cost(spark, tables_dir))


def statin_cost_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average statin cost per item per practice-month."""
    return costs.cost_per_item(spec_extract(spark, tables_dir, STATIN))


# ---------------------------------------------------------------- practice measures

def desogestrel_practice_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand share of desogestrel items per practice-month."""
    return spec_practice_measure(spark, tables_dir, DESOGESTREL)


def statin_practice_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-cost share of statin items per practice-month (prefix list as coded)."""
    return spec_practice_measure(spark, tables_dir, STATIN)


def statin_practice_measure_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-cost statin share per practice-month with the documented prefix list."""
    return spec_practice_measure(spark, tables_dir, STATIN_DOCUMENTED)


def statin_section_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-cost statin share over every lipid-regulating code."""
    return spec_practice_measure(spark, tables_dir, STATIN_SECTION)


def desogestrel_registered_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand share per registered practice-month with name, address and region."""
    return spec_registered_measure(spark, tables_dir, DESOGESTREL)


def statin_registered_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-cost statin share per registered practice-month with name, address and region."""
    return spec_registered_measure(spark, tables_dir, STATIN)


# ---------------------------------------------------------------- trends and roll-ups

def desogestrel_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.trend(spec_registered_measure(spark, tables_dir, DESOGESTREL), "spend",
                         DESOGESTREL.trend_since)


def statin_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.trend(spec_registered_measure(spark, tables_dir, STATIN), "spend",
                         STATIN.trend_since)


def desogestrel_items_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.trend(spec_registered_measure(spark, tables_dir, DESOGESTREL), "items",
                         DESOGESTREL.trend_since)


def statin_items_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.trend(spec_registered_measure(spark, tables_dir, STATIN), "items",
                         STATIN.trend_since)


def spend_trend_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly brand and total desogestrel spend side by side with the spend share."""
    return rollups.spend_wide(spec_registered_measure(spark, tables_dir, DESOGESTREL),
                              DESOGESTREL.trend_since)


def desogestrel_region_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.region_measure(spec_registered_measure(spark, tables_dir, DESOGESTREL),
                                  DESOGESTREL.trend_since)


def statin_region_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.region_measure(spec_registered_measure(spark, tables_dir, STATIN),
                                  STATIN.trend_since)


def national_month_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-wide monthly brand share and high-cost statin share over registered practices."""
    deso = rollups.national_measure(
        spec_registered_measure(spark, tables_dir, DESOGESTREL), "desogestrel")
    stat = rollups.national_measure(spec_registered_measure(spark, tables_dir, STATIN), "statin")
    return deso.unionByName(stat)


def region_rolling_3m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month rolling desogestrel brand share per region."""
    return rollups.region_rolling_3m(desogestrel_region_measure(spark, tables_dir))


def practice_annual_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year desogestrel brand share per registered practice."""
    return rollups.practice_annual(spec_registered_measure(spark, tables_dir, DESOGESTREL))


def chapter_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and items per BNF chapter and month with each chapter's share of the month's cost."""
    return rollups.chapter_spend_by_month(tables.prescribing(spark, tables_dir))


def spend_rollup_region_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered practices' cost rolled up by region, chapter and year with subtotals."""
    return rollups.spend_rollup_region_chapter(tables.prescribing(spark, tables_dir),
                                               tables.practices(spark, tables_dir))


# ---------------------------------------------------------------- deciles and panels

def desogestrel_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spec_deciles(spark, tables_dir, DESOGESTREL)


def statin_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spec_deciles(spark, tables_dir, STATIN)


def desogestrel_region_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.region_deciles(spec_registered_measure(spark, tables_dir, DESOGESTREL))


def statin_region_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.region_deciles(spec_registered_measure(spark, tables_dir, STATIN))


def approx_desogestrel_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly desogestrel deciles from a quantile sketch; each is a practice's own measure."""
    return benchmarks.approx_deciles(spec_registered_measure(spark, tables_dir, DESOGESTREL))


def desogestrel_panel_belfast(spark, tables_dir):
    return spec_panel(spark, tables_dir, DESOGESTREL, "Belfast")


def desogestrel_panel_southern(spark, tables_dir):
    return spec_panel(spark, tables_dir, DESOGESTREL, "Southern")


def desogestrel_panel_south_eastern(spark, tables_dir):
    return spec_panel(spark, tables_dir, DESOGESTREL, "South Eastern")


def desogestrel_panel_northern(spark, tables_dir):
    return spec_panel(spark, tables_dir, DESOGESTREL, "Northern")


def desogestrel_panel_western(spark, tables_dir):
    return spec_panel(spark, tables_dir, DESOGESTREL, "Western")


def statin_panel_belfast(spark, tables_dir):
    return spec_panel(spark, tables_dir, STATIN, "Belfast")


def statin_panel_southern(spark, tables_dir):
    return spec_panel(spark, tables_dir, STATIN, "Southern")


def statin_panel_south_eastern(spark, tables_dir):
    return spec_panel(spark, tables_dir, STATIN, "South Eastern")


def statin_panel_northern(spark, tables_dir):
    return spec_panel(spark, tables_dir, STATIN, "Northern")


def statin_panel_western(spark, tables_dir):
    return spec_panel(spark, tables_dir, STATIN, "Western")


def desogestrel_panels_all_regions(spark, tables_dir):
    """Panel rows of every registered practice, labelled with its region."""
    return spec_panel(spark, tables_dir, DESOGESTREL, None, keep_region=True)


def statin_panels_all_regions(spark, tables_dir):
    return spec_panel(spark, tables_dir, STATIN, None, keep_region=True)
