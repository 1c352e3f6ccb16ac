"""Physical plans stay in the JVM and reach the scan; measures keep their invariants."""

from __future__ import annotations

import dataclasses
import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rxpeer.operators.benchmarks import DECILE_STATS
from rxpeer.operators.extract import extract
from rxpeer.operators.measures import practice_measure
from rxpeer.plans import analysis_jobs, measure_jobs
from rxpeer.sources import tables
from rxpeer.spec import DESOGESTREL, STATIN

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

PLANNED_JOBS = [
    measure_jobs.desogestrel_registered_measure, measure_jobs.statin_registered_measure,
    measure_jobs.desogestrel_deciles, measure_jobs.statin_panels_all_regions,
    measure_jobs.desogestrel_region_measure, measure_jobs.statin_unit_cost,
    measure_jobs.spend_rollup_region_chapter, analysis_jobs.measure_library_practice_measure,
    analysis_jobs.practice_percentile_rank, analysis_jobs.statin_potential_savings,
    analysis_jobs.practice_measure_interval, analysis_jobs.top_spend_presentations,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", PLANNED_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_registered_measure_prunes_pushes_and_broadcasts(spark, sf001, capsys):
    df = measure_jobs.desogestrel_registered_measure(spark, sf001)
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    sections = plan.split("\n\n")
    scan = next(sec for sec in sections
                if sec.lstrip().startswith("(") and "Scan parquet" in sec
                and "prescribing.parquet" in sec)
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters:"))
    schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema:"))
    assert "GreaterThan(year,2013)" in pushed and "EqualTo(bnf_subparagraph,1)" in pushed
    for unused in ("bnf_name", "vmp_nm", "amp_nm", "total_quantity", "published_at"):
        assert unused not in schema
    assert "BroadcastHashJoin" in plan


def test_library_savings_join_without_moving_the_brands(spark, sf001, capsys):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(analysis_jobs.measure_library_potential_savings(spark, sf001), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("spec", [DESOGESTREL, STATIN], ids=lambda s: s.name)
def test_measure_is_null_or_a_percentage(spark, folder, spec):
    measure = measure_jobs.spec_practice_measure(spark, folder, spec)
    out_of_range = measure.filter(F.col("measure").isNotNull()
                                  & ~F.col("measure").between(0.0, 100.0))
    assert out_of_range.count() == 0


def test_deciles_never_decrease(spark, folder):
    rows = measure_jobs.desogestrel_deciles(spark, folder).collect()
    by_date = defaultdict(dict)
    for date, stat, value in rows:
        by_date[date][stat] = value
    for stats in by_date.values():
        values = [stats[s] for s in DECILE_STATS]
        if values[0] is not None:
            assert values == sorted(values)


def test_regions_sum_to_the_national_month(spark, folder):
    regions = (measure_jobs.desogestrel_region_measure(spark, folder).groupBy("date")
               .agg(F.sum("numerator_items").alias("n"), F.sum("denominator_items").alias("d"),
                    F.count_if(F.col("numerator_items").isNull()
                               | F.col("denominator_items").isNull()).alias("gaps")))
    national = (measure_jobs.national_month_measure(spark, folder)
                .filter(F.col("measure_name") == "desogestrel"))
    joined = regions.join(national, "date").collect()
    assert joined
    for r in joined:
        if r["gaps"] == 0 and r["numerator_items"] is not None:
            assert (r["n"], r["d"]) == (r["numerator_items"], r["denominator_items"])
    assert {r["date"] for r in regions.collect()} == {
        r["date"] for r in national.collect() if r["date"] >= datetime.date(2013, 7, 1)}


def test_repeated_prefix_and_repartitioning_change_nothing(spark, folder):
    facts = tables.prescribing(spark, folder)
    base = practice_measure(extract(facts, STATIN), STATIN)
    repeated = dataclasses.replace(
        STATIN, numerator_prefixes=STATIN.numerator_prefixes + STATIN.numerator_prefixes[:3])
    again = practice_measure(extract(facts, repeated), repeated)
    spread = practice_measure(extract(facts, STATIN).repartition(13), STATIN)
    for other in (again, spread):
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
