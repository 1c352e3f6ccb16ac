"""The whole jobs, each writing every output its analysis produces.

Each measure run writes the extract, the practice measure and the registered measure,
then builds trends, deciles, regional roll-ups and the five regional panels
from the registered measure as written: reading it back cuts the lineage, so
the nine downstream outputs neither recompute the fact aggregate nor depend
on executors that may since have been lost. Every output is overwritten, so a
rerun replaces rather than appends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpeer.operators import benchmarks, costs, library, patient_rates, rollups
from rxpeer.operators.extract import extract
from rxpeer.operators.measures import practice_measure, with_register
from rxpeer.operators.joins import bounded_broadcast
from rxpeer.workspace import output_dir, reused
from rxpeer.schemas import MEASURE_COMPONENTS, REGISTERED_MEASURE_COLUMNS
from rxpeer.sources import csv_text, tables
from rxpeer.sources.reports import write_and_read, write_csv_report, write_table
from rxpeer.spec import DESOGESTREL, REGIONS, STATIN, MeasureSpec


def _slug(region: str) -> str:
    return region.lower().replace(" ", "_")


def run_measure(spark: SparkSession, facts: DataFrame, practices_df: DataFrame,
                spec: MeasureSpec, out: str, with_unit_cost: bool = False) -> DataFrame:
    """Write every output of one measure under `out`; return the registered measure."""
    def path(name):
        return os.path.join(out, name)

    ext = write_and_read(spark, extract(facts, spec), path("extract"))
    if with_unit_cost:
        write_csv_report(costs.unit_cost(ext, spec.unit_cost_since), path("unit_cost_csv"))
    measure = write_and_read(spark, practice_measure(ext, spec), path("practice_measure"))
    registered = write_and_read(
        spark, with_register(measure, practices_df).select(*REGISTERED_MEASURE_COLUMNS),
        path("registered_measure"))
    write_and_read(spark, rollups.trend(registered, "spend", spec.trend_since), path("spend_trend"))
    write_and_read(spark, rollups.trend(registered, "items", spec.trend_since), path("items_trend"))
    deciles = write_and_read(spark, benchmarks.deciles(registered), path("deciles"))
    write_and_read(spark, rollups.region_measure(registered, spec.trend_since),
                   path("region_measure"))
    for region in REGIONS:
        write_and_read(spark, benchmarks.panel(registered, deciles, region),
                       path(f"panel_{_slug(region)}"))
    return registered


def desogestrel_full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole brand-share job; returns the registered measure."""
    out = output_dir(spark, "desogestrel_full_run", out_dir, tables_dir)
    return run_measure(spark, tables.prescribing(spark, tables_dir),
                       tables.practices(spark, tables_dir), DESOGESTREL, out)


def statin_full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole high-cost statin job, including the unit-cost CSV report; returns the registered measure."""
    out = output_dir(spark, "statin_full_run", out_dir, tables_dir)
    return run_measure(spark, tables.prescribing(spark, tables_dir),
                       tables.practices(spark, tables_dir), STATIN, out, with_unit_cost=True)


def patient_rate_full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Items and spend per 1,000 patients per practice, month and drug group; returns the practice rates.

    Also writes the monthly deciles of both rates and the rates per region.
    """
    out = output_dir(spark, "patient_rate_full_run", out_dir, tables_dir)
    rates = write_and_read(spark, patient_rates.practice_rates(
        tables.prescribing(spark, tables_dir), tables.practices(spark, tables_dir),
        tables.list_sizes(spark, tables_dir)), os.path.join(out, "practice_rates"))
    long = rates.unpivot(["drug_group", "date"], list(patient_rates.RATES), "rate", "value")
    write_table(benchmarks.quantile_table(long, ["drug_group", "date", "rate"], "value", "value"),
                os.path.join(out, "deciles"))
    write_table(patient_rates.region_rates(rates), os.path.join(out, "region_rates"))
    return rates


def release_to_measures_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw release and register lines to every library measure per registered practice.

    Identical resends are left out before parsing. Writes the typed prescribing
    rows, the register, both quarantines, the practice measures (returned), their
    monthly deciles and the measures per region; a rerun replaces them all.
    """
    out = output_dir(spark, "release_to_measures_run", out_dir, tables_dir)

    def path(name):
        return os.path.join(out, name)

    lines = tables.release_lines(spark, tables_dir)
    resends = reused(csv_text.resent_file_check(lines).filter("identical").select("file_name"))
    parsed = reused(csv_text.parse_release_lines(
        lines.join(bounded_broadcast(resends), "file_name", "left_anti")))
    write_table(csv_text.bad_release_lines(parsed), path("release_quarantine"))
    facts = write_and_read(spark, csv_text.good_release_rows(parsed), path("prescribing"))

    register_lines = reused(csv_text.parse_register_lines(tables.register_lines(spark, tables_dir)))
    write_table(csv_text.bad_register_lines(register_lines), path("register_quarantine"))
    register = write_and_read(spark, csv_text.register_snapshot(register_lines), path("register"))

    measures = library.library_practice_measure(facts, tables.measure_prefixes(spark, tables_dir))
    measures = write_and_read(spark, library.registered_library(measures, register).select(
        "measure_name", "practice", "date", "LCG", *(F.col(c).cast(
            "decimal(28,2)" if c.endswith("_spend") else "bigint").alias(c) for c in MEASURE_COMPONENTS),
        "measure"), path("practice_measures"))
    write_table(benchmarks.quantile_table(measures, ["measure_name", "date"]), path("deciles"))
    write_table(library.library_region_measure(measures.drop("LCG"), register), path("region_measures"))
    return measures
