"""The whole job from raw lines to measures, on lines made up for the test."""

from __future__ import annotations

import os

from rxpeer.plans.full_runs import release_to_measures_run
from rxpeer.sources.csv_text import REQUIRED_RELEASE_COLUMNS

HEADER = ["practice", "year", "month", "bnf_code", "total_items", "actual_cost"]


def _files():
    header = HEADER + [c for c in REQUIRED_RELEASE_COLUMNS if c not in HEADER]
    blank = [""] * (len(header) - len(HEADER))

    def row(*values):
        return ",".join([*map(str, values), *blank])

    june = [",".join(header), row(1, 2014, 6, "AB1", 1, "2.50"), row(1, 2014, 6, "AA1", 3, "1.00"),
            row(2, 2014, 6, "AA1", 5, "1.00"), row(1, 2014, 6, "AB1", "many", "1.00")]
    return {"june.csv": june, "june_resend.csv": june,
            "june_more.csv": [june[0], row(1, 2014, 6, "AA2", 4, "0.50")]}


def _write(spark, folder):
    lines = [(name, i + 1, line) for name, file in _files().items() for i, line in enumerate(file)]
    register = ["PracNo,PracticeName,Address1,Address2,Address3,Postcode,LCG",
                "1,ONE,A,B,C,ZT1 1AA,Belfast", "x,BAD,A,B,C,ZT1 1AA,Belfast"]
    schema = "file_name string, line_no bigint, line string"
    spark.createDataFrame(lines[::-1], schema).write.parquet(os.path.join(folder, "release_lines.parquet"))
    spark.createDataFrame([("register.csv", i + 1, x) for i, x in enumerate(register)], schema).write.parquet(
        os.path.join(folder, "register_lines.parquet"))
    spark.createDataFrame([("brand", "numerator", "AB"), ("brand", "denominator", "A")],
                          "measure string, role string, prefix string").write.parquet(
        os.path.join(folder, "measure_prefixes.parquet"))


def test_release_run_counts_each_release_once_and_reruns_replace(spark, scratch_dir):
    _write(spark, scratch_dir)
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        rows = release_to_measures_run(spark, scratch_dir, out).collect()
        assert [(r.measure_name, r.practice, str(r.date), r.LCG, r.numerator_items, r.denominator_items,
                 float(r.denominator_spend), r.measure) for r in rows] == [
            ("brand", 1, "2014-06-01", "Belfast", 1, 8, 4.0, 12.5)]
        counts = {name: spark.read.parquet(os.path.join(out, name)).count() for name in (
            "prescribing", "release_quarantine", "register", "register_quarantine", "deciles",
            "region_measures")}
        assert counts == {"prescribing": 4, "release_quarantine": 1, "register": 1,
                          "register_quarantine": 1, "deciles": 9, "region_measures": 1}


def test_release_run_on_the_given_tables(spark, sf0001, scratch_dir):
    rows = release_to_measures_run(spark, sf0001, scratch_dir)
    assert rows.count() == rows.select("measure_name", "practice", "date").distinct().count() > 0
