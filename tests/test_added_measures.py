"""Hand cases for generic-equivalent savings, share intervals and keyed panels.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxpeer.operators import benchmarks, savings
from rxpeer.operators.savings import generic_equivalent, generic_equivalent_savings
from rxpeer.spec import STATIN

JUNE = datetime.date(2013, 6, 1)
GENERIC_20 = "0212000B0AAABAB"    # atorvastatin 20mg, generic
BRAND_20 = "0212000B0BBABAB"      # its brand, generic equivalent GENERIC_20
ROSU_BRAND = "0212000AABBAAAA"    # high-cost, generic equivalent has no rows here


def test_generic_equivalent_codes(spark):
    df = spark.createDataFrame([(BRAND_20,), (GENERIC_20,), ("0212000",), (None,)], "bnf_code string")
    got = [r[0] for r in df.select(generic_equivalent()).collect()]
    assert got == [GENERIC_20, GENERIC_20, None, None]


def _statin_rows(spark, rows):
    return spark.createDataFrame(
        [(p, JUNE, c, None if q is None else Decimal(q), None if v is None else Decimal(v))
         for p, c, q, v in rows],
        "practice bigint, date date, bnf_code string, total_quantity decimal(18,3), "
        "actual_cost decimal(18,2)")


def test_generic_equivalent_savings(spark):
    rows = [
        (1, GENERIC_20, "100.000", "5.00"),
        (2, GENERIC_20, "200.000", "10.00"),    # price 15 / 300 = 0.05
        (1, BRAND_20, "30.000", "20.00"),       # at generic 1.50, saving 18.50
        (1, ROSU_BRAND, "10.000", "7.00"),      # unpriced
        (3, GENERIC_20, "5.000", None),         # no cost: left out, not a high-cost row anyway
        (4, BRAND_20, "0.100", "0.03"),         # at generic 0.005: exact ties round to even
        (5, BRAND_20, None, "9.00"),            # no quantity: left out
    ]
    got = {r["practice"]: r for r in generic_equivalent_savings(
        _statin_rows(spark, rows), STATIN.numerator_prefixes).collect()}
    assert set(got) == {1, 4}
    one = got[1]
    assert one["high_cost_quantity"] == Decimal("40.000")
    assert one["high_cost_spend"] == Decimal("27.00")
    assert one["generic_equivalent_cost"] == 1.5
    assert one["unpriced_spend"] == Decimal("7.00")
    assert one["saving"] == 18.5
    assert got[4]["generic_equivalent_cost"] == 0.0
    assert got[4]["saving"] == 0.02


def test_library_savings_sum_only_brands_per_practice(spark, monkeypatch):
    kept, reused = [], savings.reused
    monkeypatch.setattr(savings, "reused", lambda df: kept.append(reused(df)) or kept[-1])
    other = "0501013B0"               # a chemical without a listed brand
    rows = [
        *((p, 6, GENERIC_20, "100.000", "5.00") for p in (1, 2, 3, None)),    # price 0.05
        (1, 6, BRAND_20, "30.000", "20.00"), (1, 6, BRAND_20, "30.000", "20.00"),    # a repeated row counts
        (None, 6, BRAND_20, "20.000", "4.00"),
        (2, 7, BRAND_20, "10.000", "7.00"),      # no generic that month
        (2, 13, BRAND_20, "10.000", "7.00"), (2, 6, BRAND_20, None, "7.00"), (2, 6, None, "10.000", "7.00"),
        *((p, 6, f"{other}{end}", "10.000", "1.00") for p in (1, 2, 3) for end in ("AAABAB", "BBABAB")),
    ]
    facts = spark.createDataFrame(
        [(p, 2013, m, c, q and Decimal(q), Decimal(v)) for p, m, c, q, v in rows],
        "practice bigint, year int, month int, bnf_code string, total_quantity decimal(18,3), "
        "actual_cost decimal(18,2)")
    prefixes = spark.createDataFrame(
        [("brand", "numerator", "0212000B0B"), ("brand", "numerator", "0212000B0BB"),
         ("brand", "denominator", "0212000B0"), ("other", "numerator", other)],
        "measure string, role string, prefix string")
    got = {(r.practice, r.date.month): (float(r.brand_cost), float(r.unpriced_cost), r.generic_cost, r.saving)
           for r in savings.library_savings(facts, prefixes).collect()}
    assert got == {(1, 6): (40, 0, 3, 37), (None, 6): (4, 0, 1, 3), (2, 7): (7, 7, None, None)}
    # The month's generics are one row, whoever dispensed them, and other chemicals none.
    assert sorted((r.bnf_code, r.practice or 0) for r in kept[0].collect()) == [
        (GENERIC_20, 0), (BRAND_20, 0), (BRAND_20, 1), (BRAND_20, 2)]
    assert savings.library_savings(facts, prefixes.filter("measure = 'other'")).count() == 0
    assert savings.library_savings(facts.limit(0), prefixes).count() == 0


def test_wilson_interval_bounds(spark):
    df = spark.createDataFrame([(0, 7), (7, 7), (8, 7), (1, 0), (None, 5)], "k bigint, n bigint")
    lower, upper = benchmarks.wilson_interval(F.col("k"), F.col("n"), 1.96)
    got = [tuple(r) for r in df.select(lower, upper).collect()]
    # 0 of 7: upper bound z^2 / (n + z^2) = 3.8416 / 10.8416.
    assert got[0] == (0.0, 35.434)
    assert got[1] == (64.566, 100.0)
    assert got[2:] == [(None, None)] * 3


def test_share_interval_reading(spark):
    # Shares 1%, 50% (nine practices), 90% and 100%: p10 is 50 and p90 is 86.
    counts = [(1, 900, 1000), (2, 1, 1), (3, 10, 1000), (4, 500, 1000), (5, 0, 0)]
    counts += [(p, 500, 1000) for p in range(6, 14)]
    registered = spark.createDataFrame(
        [(p, JUNE, "Belfast", k, n, round(100 * k / n, 3) if n else None) for p, k, n in counts],
        "practice bigint, date date, LCG string, numerator_items bigint, "
        "denominator_items bigint, measure double")
    decile_df = benchmarks.deciles(registered)
    got = {r["practice"]: r for r in benchmarks.share_interval(registered, decile_df).collect()}
    assert (got[1]["percentile10"], got[1]["percentile90"]) == pytest.approx((50.0, 86.0))
    readings = {p: got[p]["reading"] for p in range(1, 6)}
    # 1 of 1 is a share of 100% but its interval is wide, so it is not flagged.
    assert readings == {1: "above_p90", 2: "within", 3: "below_p10", 4: "within", 5: None}


def test_keyed_panel_meets_only_its_own_deciles(spark):
    registered = spark.createDataFrame(
        [("a", 1, JUNE, "Belfast", 10.0), ("a", 2, JUNE, "Belfast", 20.0),
         ("b", 1, JUNE, "Belfast", 50.0)],
        "measure_name string, practice bigint, date date, LCG string, measure double")
    decile_df = benchmarks.quantile_table(registered, ["measure_name", "date"])
    out = benchmarks.panel(registered, decile_df, keep_region=True, keys=("measure_name",))
    counts = {(r[0], r[1]): r[2] for r in
              out.groupBy("measure_name", "practice").count().collect()}
    assert counts == {("a", 1): 10, ("a", 2): 10, ("b", 1): 10}
    medians = {r["measure_name"]: r["value"] for r in
               out.filter((F.col("stat") == "median") & (F.col("practice") == 1)).collect()}
    assert medians == {"a": 15.0, "b": 50.0}
