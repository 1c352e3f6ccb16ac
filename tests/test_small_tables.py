"""Jobs over a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from rxpeer.plans import analysis_jobs, full_runs, ingest_jobs, measure_jobs
from rxpeer.schemas import PRESCRIBING_SCHEMA, REGISTER_SCHEMA
from rxpeer.sources.reports import read_csv_report

D = datetime.date
LIPID, PILL = (2, 12, 0, 0), (7, 3, 2, 1)
ATORVA, BRAND, EZETIMIBE = "0212000B0AAAAAA", "0212000B0BBABAB", "0212000L0AAAAAA"

# practice, year, month, code, bnf_name, vmp_nm, amp_nm, levels, items, quantity, cost
ROWS = [
    (1, 2013, 5, ATORVA, "Atorva 10", "Atorvastatin", "NULL", LIPID, 1, "10", "1.00"),
    (1, 2013, 6, ATORVA, "Atorva 10", "Atorvastatin", "NULL", LIPID, 6, "10", "1.00"),
    (1, 2013, 6, BRAND, "Lipitor", "Atorvastatin", "Lipitor", LIPID, 2, "10", "9.00"),
    (1, 2013, 6, ATORVA, "Atorva 10", "ATORVASTATIN", "NULL", LIPID, 50, "10", "1.00"),
    (1, 2013, 6, ATORVA, "Atorva 10", "Atorvastatin", "null", (2, None, 0, 0), 50, "10", "1.00"),
    (1, 2013, 13, ATORVA, "Atorva 10", "Atorvastatin", "NULL", LIPID, 50, "10", "1.00"),
    # A code of the section outside the statins, and one outside the section.
    (2, 2016, 1, "0212000X0BBAAAA", "Vytorin", "Ezetimibe / statin", "null", LIPID, 3, "0", "4.00"),
    (2, 2016, 1, "0205000A0AAAAAA", "Other", "Other statin", None, LIPID, 4, "8", "2.00"),
    (2, 2016, 1, None, "Gel", "Statin gel / statin", None, LIPID, 5, "4", "1.00"),
    (2, 2016, 1, ATORVA, "Atorva 10", "Atorvastatin", "NULL", LIPID, 5, "100", "10.00"),
    (2, 2016, 3, ATORVA, "Atorva 10", "Atorvastatin", "NULL", LIPID, 5, "100", "12.00"),
    (2, 2016, 4, ATORVA, "Atorva 10", "Atorvastatin", "NULL", LIPID, 5, "100", "15.00"),
    (2, 2016, 4, EZETIMIBE, "atorva 10 ", "statin", "NULL", LIPID, 5, "100", None),
    (2, 2016, 4, EZETIMIBE, "Atorva 10", "other", "NULL", LIPID, 5, "100", "1.00"),
    (1, 2013, 5, "0703021Q0BBAAAA", "Cerazette", "Desogestrel", "Cerazette", PILL, 1, "1", "1.00"),
    (1, 2013, 8, "0703021Q0BBAAAA", "Cerazette", "Desogestrel", "Cerazette", PILL, 1, "1", "1.00"),
    (1, 2013, 8, "0703021Q0AAAAAA", "Desogestrel", "Desogestrel", "NULL", PILL, 3, "1", "1.00"),
    (2, 2013, 7, "0703021Q0AAAAAA", "Desogestrel", "Desogestrel", "NULL", PILL, 3, "1", "1.00"),
    (2, 2013, 6, "0703021Q0AAAAAA", "Desogestrel", "Desogestrel", "NULL", (7, 3, 2, 2), 3, "1", "1.00"),
]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    when = datetime.datetime(2017, 1, 1)

    def amount(text):
        return None if text is None else Decimal(text)

    facts = [(p, y, m, code, name, vmp, amp, *levels, items, amount(q), amount(c), when)
             for p, y, m, code, name, vmp, amp, levels, items, q, c in ROWS]
    header = "PracNo,PracticeName,Address1,Address2,Address3,Postcode,LCG"
    register = [(1, "A", "x", None, None, None, "Belfast "), (2, "B", "x", None, None, None, "Western")]
    lines = [header, "1,A,x,,,,Belfast", "2,B,x,,,,Southern", "3,C,x,,,,Southern"]
    tables = {"prescribing": (facts, PRESCRIBING_SCHEMA), "practices": (register, REGISTER_SCHEMA),
              "register_lines": ([("r.csv", i, t) for i, t in enumerate(lines, 1)],
                                 "file_name string, line_no bigint, line string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_extracts_cut_by_level_name_and_month(spark, small, scratch_dir):
    got = measure_jobs.statin_extract(spark, small, scratch_dir).collect()
    june = {(r.bnf_code, r.amp_nm, r.total_items) for r in got if r.date == D(2013, 6, 1)}
    assert june == {(ATORVA, None, 6), (BRAND, "Lipitor", 2)}
    assert len(got) == 9 and {r.amp_nm for r in got} == {None, "Lipitor", "null"}
    got = measure_jobs.desogestrel_extract(spark, small, os.path.join(scratch_dir, "pill")).collect()
    assert sorted((r.date, r.total_items) for r in got) == [(D(2013, 7, 1), 3), (D(2013, 8, 1), 1), (D(2013, 8, 1), 3)]


def test_unit_costs_and_classes(spark, small, scratch_dir):
    expected = [("0205000A0AAAAAA", "Other", 2.0, 8.0, 0.25), (ATORVA, "Atorva 10", 37.0, 300.0, 0.12),
                (EZETIMIBE, "atorva 10 ", None, 100.0, None), ("0212000X0BBAAAA", "Vytorin", 4.0, 0.0, None),
                (None, "Gel", 1.0, 4.0, 0.25)]
    table = measure_jobs.statin_unit_cost(spark, small, scratch_dir)
    assert [tuple(r) for r in table.collect()] == expected
    report = read_csv_report(spark, os.path.join(scratch_dir, "report_csv"), table.schema)
    assert sorted(map(tuple, report.collect()), key=str) == sorted(expected, key=str)
    for job in (measure_jobs.statin_cost_class, measure_jobs.statin_cost_class_documented):
        labels = {r[0]: r[-1] for r in job(spark, small).collect()}
        high = [code for code, label in labels.items() if label in (True, "high", "High")]
        assert high == ["0212000X0BBAAAA"]


def test_section_share_leaves_out_codes_of_other_sections(spark, small):
    def share(job):
        return {(r.practice, r.date): (r.numerator_items, r.denominator_items, r.measure)
                for r in job(spark, small).collect()}[2, D(2016, 1, 1)]

    assert share(measure_jobs.statin_practice_measure) == (3, 17, 17.647)
    assert share(measure_jobs.statin_section_share) == (3, 8, 37.5)


def test_region_rows_come_in_order_of_time(spark, small):
    dates = [r.date for r in measure_jobs.desogestrel_region_measure(spark, small).collect()]
    assert dates == sorted(dates) and set(dates) == {D(2013, 7, 1), D(2013, 8, 1)}


def test_price_changes_skip_months_without_a_price(spark, small):
    # 0.10, 0.12 and 0.15 a unit: the first step is exactly a fifth and does not count.
    got = measure_jobs.unit_cost_price_changes(spark, small).where("date >= '2016-02-01'").collect()
    assert [(r.bnf_code, r.previous_date, r.date, r.change_pct) for r in got] == [
        (ATORVA, D(2016, 3, 1), D(2016, 4, 1), 25.0)]


def test_name_variants(spark, small):
    got = {r.bnf_code: tuple(r)[1:] for r in analysis_jobs.presentation_name_variants(spark, small).collect()}
    assert got == {EZETIMIBE: (2, 1, "Atorva 10")}


def test_practices_that_change_region(spark, small):
    got = [tuple(r) for r in ingest_jobs.region_reassignment(spark, small).collect()]
    assert got == [(2, "Western", "Southern", sum(r[8] for r in ROWS if r[0] == 2))]


def test_forecast_leans_on_peers(spark, small):
    got = {r.practice: r for r in analysis_jobs.measure_forecast_next_month(spark, small).collect()}
    # One known month each, and the practice is its month's only peer: the forecast is its own level.
    assert set(got) == {1, 2}
    assert 25.0 in tuple(got[1]) and 0.0 in tuple(got[2])


def test_statin_full_run_returns_the_registered_measure(spark, small, scratch_dir):
    got = full_runs.statin_full_run(spark, small, scratch_dir).collect()
    assert sorted((r.practice, r.date, r.numerator_items, r.denominator_items) for r in got) == [
        (1, D(2013, 6, 1), 2, 8), (2, D(2016, 1, 1), 3, 17), (2, D(2016, 3, 1), 0, 5), (2, D(2016, 4, 1), 0, 10)]
    assert os.path.isdir(os.path.join(scratch_dir, "panel_belfast"))


def test_similar_practices_share_a_cluster(spark, sf0001):
    got = analysis_jobs.practice_similarity_clusters(spark, sf0001)
    rows = got.collect()
    assert len({r.practice for r in rows}) == len(rows) > 0
    assert {tuple(r) for r in analysis_jobs.practice_similarity_clusters(spark, sf0001).collect()} == set(map(tuple, rows))
