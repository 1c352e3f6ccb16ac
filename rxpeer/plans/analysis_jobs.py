"""Quality checks, revisions, rankings, trajectories, savings and the measure library.

Each function takes (spark, tables_dir) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxpeer.operators import (
    benchmarks, clusters, library, patient_rates, quality, rankings, revisions, savings, spend_drivers,
    trajectories,
)
from rxpeer.plans.measure_jobs import (
    desogestrel_region_measure, spec_extract, spec_registered_measure,
)
from rxpeer.workspace import reused
from rxpeer.sources import tables
from rxpeer.spec import DESOGESTREL, STATIN

BRAND_PREFIX = "0703021Q0BB"      # the desogestrel brand
GENERIC_PREFIX = "0703021Q0AA"    # generic desogestrel
CHEMICAL_PREFIX = "0703021Q0"     # any desogestrel


def _facts(spark, tables_dir):
    return tables.prescribing(spark, tables_dir)


def _register(spark, tables_dir):
    return tables.practices(spark, tables_dir)


# ---------------------------------------------------------------- quality

def invalid_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_month_rows(_facts(spark, tables_dir))


def code_hierarchy_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.code_hierarchy_mismatch(_facts(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(_facts(spark, tables_dir))


def facts_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.facts_quality_profile(_facts(spark, tables_dir))


def presentation_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.presentation_name_variants(_facts(spark, tables_dir))


def register_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.register_quality_report(_register(spark, tables_dir))


def practice_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.practice_month_totals(_facts(spark, tables_dir))


def approx_distinct_presentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_presentations(_facts(spark, tables_dir))


def practice_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.practice_lifecycle(_facts(spark, tables_dir), _register(spark, tables_dir))


def unregistered_practice_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unregistered_practice_activity(_facts(spark, tables_dir),
                                                  _register(spark, tables_dir))


# ---------------------------------------------------------------- releases and reissues

def release_revision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.revision_log(_facts(spark, tables_dir))


def reissue_revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.reissue_impact(_facts(spark, tables_dir))


# ---------------------------------------------------------------- rankings

def top_spend_presentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_spend_presentations(_facts(spark, tables_dir))


def top_brand_spend_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_brand_spend_practices(
        spec_registered_measure(spark, tables_dir, DESOGESTREL))


def region_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.region_rank_by_month(desogestrel_region_measure(spark, tables_dir))


# ---------------------------------------------------------------- trajectories

def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectories.month_over_month(spec_registered_measure(spark, tables_dir, DESOGESTREL))


def practice_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectories.trend_slope(spec_registered_measure(spark, tables_dir, DESOGESTREL))


def practice_switch_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectories.switch_month(spec_registered_measure(spark, tables_dir, DESOGESTREL))


def practice_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectories.month_gaps(spec_registered_measure(spark, tables_dir, DESOGESTREL))


def cross_measure_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectories.cross_measure_correlation(
        spec_registered_measure(spark, tables_dir, DESOGESTREL),
        spec_registered_measure(spark, tables_dir, STATIN))


def measure_forecast_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-month desogestrel brand share per practice from its recent level and the peer median."""
    registered = reused(spec_registered_measure(spark, tables_dir, DESOGESTREL))
    return trajectories.forecast_next_month(registered, benchmarks.deciles(registered))


# ---------------------------------------------------------------- savings and mix

def desogestrel_potential_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return savings.potential_savings(spec_extract(spark, tables_dir, DESOGESTREL),
                                     BRAND_PREFIX, GENERIC_PREFIX)


def region_potential_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return savings.region_savings(desogestrel_potential_savings(spark, tables_dir),
                                  _register(spark, tables_dir))


def statin_potential_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-cost statin spend per practice-month less its cost at generic-equivalent prices."""
    return savings.generic_equivalent_savings(spec_extract(spark, tables_dir, STATIN),
                                              STATIN.numerator_prefixes)


def statin_region_potential_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statin generic-equivalent savings of registered practices per region and month."""
    return savings.region_savings(statin_potential_savings(spark, tables_dir),
                                  _register(spark, tables_dir), spend="high_cost_spend")


def desogestrel_presentation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return savings.presentation_mix(spec_extract(spark, tables_dir, DESOGESTREL), CHEMICAL_PREFIX)


# ---------------------------------------------------------------- measure library

def measure_library_practice_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.library_practice_measure(_facts(spark, tables_dir),
                                            tables.measure_prefixes(spark, tables_dir))


def measure_library_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    registered = library.registered_library(
        measure_library_practice_measure(spark, tables_dir), _register(spark, tables_dir))
    return benchmarks.quantile_table(registered, ["measure_name", "date"], value_name="value")


def measure_library_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practice-versus-deciles panel rows for every measure of the prefix table, with the region."""
    registered = reused(library.registered_library(
        measure_library_practice_measure(spark, tables_dir), _register(spark, tables_dir)))
    decile_df = benchmarks.quantile_table(registered, ["measure_name", "date"])
    return benchmarks.panel(registered, decile_df, keep_region=True, keys=("measure_name",))


def measure_library_region_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library.library_region_measure(measure_library_practice_measure(spark, tables_dir),
                                          _register(spark, tables_dir))


def practice_similarity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices grouped by the level and trend of their brand and high-cost statin shares."""
    return clusters.similarity_clusters(spec_registered_measure(spark, tables_dir, DESOGESTREL),
                               spec_registered_measure(spark, tables_dir, STATIN))


# ---------------------------------------------------------------- standing against peers

def practice_percentile_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.percentile_rank(reused(spec_registered_measure(spark, tables_dir, DESOGESTREL)))


def practice_decile_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    registered = reused(spec_registered_measure(spark, tables_dir, DESOGESTREL))
    return benchmarks.decile_band(registered, benchmarks.deciles(registered))


def practice_gap_to_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    registered = reused(spec_registered_measure(spark, tables_dir, DESOGESTREL))
    return benchmarks.gap_to_median(registered, benchmarks.deciles(registered))


def persistent_high_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    registered = reused(spec_registered_measure(spark, tables_dir, DESOGESTREL))
    return benchmarks.persistent_high_outliers(registered, benchmarks.deciles(registered))


def practice_measure_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilson interval of each registered practice-month brand share, read against the deciles."""
    registered = reused(spec_registered_measure(spark, tables_dir, DESOGESTREL))
    return benchmarks.share_interval(registered, benchmarks.deciles(registered))


def statin_measure_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilson interval of each registered practice-month high-cost statin share, against its deciles."""
    registered = reused(spec_registered_measure(spark, tables_dir, STATIN))
    return benchmarks.share_interval(registered, benchmarks.deciles(registered))


def measure_library_percentile_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered practice's monthly percentile rank on every measure of the prefix table."""
    registered = reused(library.registered_library(
        measure_library_practice_measure(spark, tables_dir), _register(spark, tables_dir)))
    return benchmarks.percentile_rank(registered, keys=("measure_name",))


def measure_library_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilson interval of every library measure per registered practice-month, against its deciles."""
    registered = reused(library.registered_library(
        measure_library_practice_measure(spark, tables_dir), _register(spark, tables_dir)))
    decile_df = benchmarks.quantile_table(registered, ["measure_name", "date"])
    return benchmarks.share_interval(registered, decile_df, keys=("measure_name",))


def measure_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benchmarks.anomaly_flags(spec_registered_measure(spark, tables_dir, DESOGESTREL))


# ---------------------------------------------------------------- patients, prices and volumes

def region_patient_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and spend per 1,000 patients of each region, BNF section and month."""
    return patient_rates.region_section_rates(
        _facts(spark, tables_dir), _register(spark, tables_dir), tables.list_sizes(spark, tables_dir))


def spend_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each BNF section's yearly change in spend, split into price, volume and product changes."""
    return spend_drivers.spend_change_drivers(_facts(spark, tables_dir))


def measure_library_prefix_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefixes of the measure library that match nothing, repeat others or leave the denominator."""
    return library.prefix_check(_facts(spark, tables_dir), tables.measure_prefixes(spark, tables_dir))


def measure_library_potential_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each practice would save on every measure that lists branded products."""
    return savings.library_savings(_facts(spark, tables_dir), tables.measure_prefixes(spark, tables_dir))
