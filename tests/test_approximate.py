"""The approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import bisect
import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from rxpeer.operators.benchmarks import DECILE_LEVELS, DECILE_STATS, approx_deciles
from rxpeer.plans import analysis_jobs, measure_jobs
from rxpeer.spec import DESOGESTREL


def test_approx_deciles_are_month_values_within_rank_error(spark, sf001):
    registered = measure_jobs.spec_registered_measure(spark, sf001, DESOGESTREL)
    values = defaultdict(list)
    for date, measure in registered.select("date", "measure").collect():
        values[date].append(measure)
    got = defaultdict(dict)
    for date, stat, measure in measure_jobs.approx_desogestrel_deciles(spark, sf001).collect():
        got[date][stat] = measure
    assert set(got) == set(values)
    for date, stats in got.items():
        xs = sorted(v for v in values[date] if v is not None)
        assert set(stats) == set(DECILE_STATS)
        if not xs:
            assert all(v is None for v in stats.values())
            continue
        n = len(xs)
        ordered = [stats[s] for s in DECILE_STATS]
        assert ordered == sorted(ordered)
        for p, v in zip(DECILE_LEVELS, ordered):
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v) - 1
            assert lo <= hi, (date, p, v)           # one of the month's values
            target = (n - 1) * p
            nearest = min(max(target, lo), hi)      # the closest rank holding v
            assert abs(nearest - target) <= max(0.5, 0.01 * n) + 1e-9, (date, p, v)


def test_approx_deciles_hit_the_nearest_rank_of_months_of_any_size(spark):
    sizes = [*range(1, 111), 399, 400, 1000, 20_000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n int").selectExpr(
        "date_add(date'2000-01-01', n) as date", "explode(sequence(0, n - 1)) as measure")
    start = datetime.date(2000, 1, 1)
    got = approx_deciles(rows).collect()
    assert len(got) == 9 * len(sizes)
    for r in got:
        n, level = (r.date - start).days, DECILE_LEVELS[DECILE_STATS.index(r.stat)]
        assert abs(r.measure - (n - 1) * level) <= max(0.5, 0.01 * n) + 1e-9, (n, r.stat)


def test_approx_distinct_presentations_within_five_percent(spark, sf001):
    facts = spark.read.parquet(f"{sf001}/prescribing.parquet")
    dated = facts.filter(F.col("month").between(1, 12) & F.col("year").isNotNull())
    exact = dated.groupBy("practice", "year", "month").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.count_distinct("bnf_code").alias("exact"))
    exact = exact.select("practice", F.make_date("year", "month", F.lit(1)).alias("date"),
                         "exact_rows", "exact")
    got = analysis_jobs.approx_distinct_presentations(spark, sf001)
    joined = got.join(exact, [got["practice"].eqNullSafe(exact["practice"]),
                              got["date"] == exact["date"]], "full_outer").collect()
    assert all(r["rows"] is not None and r["exact_rows"] is not None for r in joined)
    assert all(r["rows"] == r["exact_rows"] for r in joined)
    assert all(r["presentations"] == 0 for r in joined if r["exact"] == 0)
    close = sum(1 for r in joined if abs(r["presentations"] - r["exact"]) <= 0.05 * r["exact"])
    assert close >= 0.95 * len(joined)
