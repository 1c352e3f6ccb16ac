"""Small hand-computed cases for the traps of the measure semantics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxpeer.functions.aggregates import strict_sum, strict_sum_where
from rxpeer.functions.arithmetic import percent_share, rounded_ratio
from rxpeer.functions.dates import month_after, month_date, month_on_or_after
from rxpeer.functions.predicates import starts_with_any
from rxpeer.operators import benchmarks, rollups
from rxpeer.operators.measures import practice_measure, with_register
from rxpeer.operators.quality import exact_duplicate_rows
from rxpeer.operators.trajectories import cross_measure_correlation
from rxpeer.schemas import PRESCRIBING_SCHEMA, REGISTER_SCHEMA
from rxpeer.spec import DESOGESTREL, STATIN, STATIN_DOCUMENTED

D = datetime.date
JUNE, JULY = D(2013, 6, 1), D(2013, 7, 1)

EXTRACT_ROWS = [
    (1, JUNE, "0703021Q0BBAAAA", 1, "9.00"),
    (1, JUNE, "0703021Q0AAAAAA", 63, "189.00"),
    (1, JULY, "0703021Q0BBAAAA", 1, "9.00"),
    (1, JULY, "0703021Q0AAAAAA", 9, "27.00"),
    (2, JULY, "0703021Q0AAAAAA", 30, "90.00"),
    (2, JULY, None, 5, "5.00"),
    (3, JULY, "0703021Q0BBAAAA", 2, "18.00"),
    (3, JULY, "0703021Q0BCAAAA", 2, "8.00"),
    (4, JULY, "0703021Q0BBAAAA", 6, "54.00"),
    (5, JULY, "0703021N0AAAAAA", 7, "14.00"),
    (99, JULY, "0703021Q0BBAAAA", 50, "450.00"),
]

REGISTER_ROWS = [
    (1, "A", "x", None, None, None, "Belfast"),
    (2, "B", "x", None, None, None, "Belfast"),
    (3, "C", "x", None, None, None, "Western"),
    (4, "D", "x", None, None, None, "Western"),
    (5, "E", "x", None, None, None, "Northern"),
    (6, "F", "x", None, None, None, "Southern"),
]


@pytest.fixture()
def extract_df(spark):
    rows = [(p, d, c, i, Decimal(s)) for p, d, c, i, s in EXTRACT_ROWS]
    return spark.createDataFrame(
        rows, "practice bigint, date date, bnf_code string, total_items bigint, "
              "actual_cost decimal(18,2)")


@pytest.fixture()
def register_df(spark):
    return spark.createDataFrame(REGISTER_ROWS, REGISTER_SCHEMA)


def test_brand_share_per_practice_month(extract_df):
    got = {(r.practice, r.date): r for r in practice_measure(extract_df, DESOGESTREL).collect()}
    assert got[(1, JUNE)].measure == 1.562          # 1/64 is a tie; half-to-even
    assert got[(1, JULY)].measure == 10.0
    assert got[(2, JULY)].numerator_items == 0      # empty sum is 0, a null code matches nothing
    assert got[(2, JULY)].measure == 0.0
    assert got[(3, JULY)].measure == 50.0           # another brand counts only below
    assert got[(4, JULY)].measure == 100.0
    assert got[(5, JULY)].measure is None           # 0/0 keeps the row
    assert got[(5, JULY)].denominator_items == 0
    assert got[(99, JULY)].measure == 100.0
    assert len(got) == 7


def test_register_join_trends_deciles_regions_and_panel(extract_df, register_df):
    registered = with_register(practice_measure(extract_df, DESOGESTREL), register_df)
    assert registered.count() == 6                  # practices 6 and 99 drop out
    spend = {(r.date, r.stat): r.spend
             for r in rollups.trend(registered, "spend", JULY).collect()}
    assert spend == {(JULY, "numerator_spend"): Decimal("81.00"),
                     (JULY, "denominator_spend"): Decimal("206.00")}
    items = {(r.date, r.stat): r.items
             for r in rollups.trend(registered, "items", JULY).collect()}
    assert items == {(JULY, "numerator_items"): 9, (JULY, "denominator_items"): 50}
    dec = benchmarks.deciles(registered)
    june = [r.measure for r in dec.filter(F.col("date") == JUNE).collect()]
    assert june == [1.562] * 9
    july = {r.stat: r.measure for r in dec.filter(F.col("date") == JULY).collect()}
    want = [3, 6, 9, 18, 30, 42, 55, 70, 85]
    assert [round(july[s], 6) for s in benchmarks.DECILE_STATS] == want
    region = {r.LCG: (r.measure, r.measure_spend)
              for r in rollups.region_measure(registered, JULY).collect()}
    assert region["Belfast"] == (2.5, 7.143)        # a ratio of sums, not a mean of ratios
    assert region["Western"] == (80.0, 90.0)
    assert region["Northern"] == (None, None)
    panel = benchmarks.panel(registered, dec, "Belfast")
    assert panel.count() == 39                      # 3 own rows + 2 practices x 18 decile rows
    assert panel.filter((F.col("practice") == 2) & (F.col("date") == JUNE)).count() == 9


STATIN_ROWS = [("0212000AAAAAAAA", 1), ("0212000B0AAADAD", 2), ("0212000B0AAALAL", 4),
               ("0212000B0AAANAN", 8), ("0212000B0AAAPAP", 16), ("0212000Y0AAADAD", 32),
               (None, 37)]


def test_statin_code_lists(spark):
    rows = [(1, JULY, c, n, Decimal("1.00")) for c, n in STATIN_ROWS]
    df = spark.createDataFrame(rows, "practice bigint, date date, bnf_code string, "
                                     "total_items bigint, actual_cost decimal(18,2)")
    coded = practice_measure(df, STATIN).first()
    documented = practice_measure(df, STATIN_DOCUMENTED).first()
    assert coded.denominator_items == 100           # the row with no code counts below
    assert coded.measure == 3.0
    assert documented.measure == 29.0


def test_expressions(spark):
    df = spark.createDataFrame(
        [(Decimal("1521062.08"), Decimal("2621995.000")), (Decimal("115068.47"), Decimal("1585944.000")),
         (Decimal("14.51"), Decimal("59.000")), (Decimal("5.00"), Decimal("0.000"))],
        "c decimal(28,2), q decimal(28,3)")
    got = [r[0] for r in df.select(rounded_ratio("c", "q", 2, num_scale=2, den_scale=3)).collect()]
    assert got == [0.58, 0.07, 0.25, None]
    g = spark.createDataFrame([(1, 1, True), (1, None, False), (2, 1, True), (2, None, True)],
                              "k int, x bigint, p boolean")
    sums = {r.k: (r.s, r.w) for r in g.groupBy("k").agg(
        strict_sum("x").alias("s"), strict_sum_where(F.col("p"), "x").alias("w")).collect()}
    assert sums[1] == (None, 1)                     # null outside the predicate is ignored
    assert sums[2] == (None, None)
    months = spark.createDataFrame([(2016, 13), (2016, 0), (None, 5), (2016, 12)], "year int, month int")
    assert [r[0] for r in months.select(month_date()).collect()] == [None, None, None, D(2016, 12, 1)]
    shares = spark.createDataFrame([(1, 64), (1, 320), (0, 0), (3, None)], "n bigint, d bigint")
    assert [r[0] for r in shares.select(percent_share("n", "d")).collect()] == [1.562, 0.312, None, None]


def test_sentinel_and_prefix_predicates(spark):
    df = spark.createDataFrame([("NULL",), ("null",), ("x",), (None,)], "amp_nm string")
    got = [r[0] for r in df.select(F.nullif(F.col("amp_nm"), F.lit("NULL"))).collect()]
    assert got == [None, "null", "x", None]
    codes = spark.createDataFrame([("0212000AAB",), (None,), ("0703",)], "c string")
    flags = [r[0] for r in codes.select(starts_with_any("c", ["0212", "0212"])).collect()]
    assert flags == [True, False, False]


def test_month_cutoffs(spark):
    df = spark.createDataFrame([(2013, 5), (2013, 6), (2013, 7), (2012, 12), (2014, 1), (2013, 13)],
                               "year int, month int")
    after = [tuple(r) for r in df.filter(month_after(D(2013, 5, 1))).collect()]
    assert after == [(2013, 6), (2013, 7), (2014, 1)]
    since = [tuple(r) for r in df.filter(month_on_or_after(D(2013, 7, 1))).collect()]
    assert since == [(2013, 7), (2014, 1)]


def test_correlation_is_null_where_a_measure_never_varies(spark):
    def measure(values):
        rows = [(p, D(2014, m, 1), v) for p, vs in values.items() for m, v in enumerate(vs, 1)]
        return spark.createDataFrame(rows, "practice bigint, date date, measure double")

    first = measure({1: [1.0, 2.0, 3.0, 4.0], 2: [1.0, 2.0, 3.0, None], 3: [5.0, 6.0]})
    second = measure({1: [0.0, 0.0, 0.0, 0.0], 2: [6.0, 4.0, 2.0, 9.0], 3: [1.0, 2.0]})
    got = {r.practice: (r.pairs, r.correlation) for r in cross_measure_correlation(first, second).collect()}
    assert got == {1: (4, None), 2: (3, pytest.approx(-1.0))}


@pytest.mark.parametrize("max_hashes", [0, 100])
def test_duplicate_rows_are_shuffled_only_where_hashes_repeat(spark, max_hashes):
    def fact(practice, name):
        return (practice, 2014, 1, None, name, "a", None, 1, 2, 3, 4, 5, Decimal(6), Decimal(7),
                datetime.datetime(2014, 3, 1))

    rows = [fact(1, "x"), fact(1, "x"), fact(1, "X"), fact(None, None), fact(None, None), fact(None, None),
            *(fact(i, "single") for i in range(2, 50))]
    facts = spark.createDataFrame(rows, PRESCRIBING_SCHEMA)
    found = exact_duplicate_rows(facts, max_hashes)
    assert {(r.practice, r.bnf_name, r.copies) for r in found.collect()} == {(1, "x", 2), (None, None, 3)}
    # The rows that occur once are left out before the rows are grouped.
    assert ("LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()) == (max_hashes > 0)
