"""Price, code repair, outlier and vintage jobs against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from rxpeer.plans import price_jobs
from rxpeer.spec import STATIN


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    facts = spark.read.parquet(os.path.join(odd_dir, "prescribing.parquet")).collect()
    register = {r.PracNo for r in spark.read.parquet(os.path.join(odd_dir, "practices.parquet")).collect()}
    return facts, register


def latest(facts, register):
    newest = defaultdict(lambda: None)
    for r in facts:
        k = (r.practice, r.year, r.month)
        newest[k] = max(newest[k] or r.published_at, r.published_at)
    return [r for r in facts if r.practice in register and r.year is not None and r.month in range(1, 13)
            and r.published_at == newest[r.practice, r.year, r.month]]


def test_missing_codes_are_found_by_name(spark, odd_dir, rows, scratch_dir):
    codes, lacking = defaultdict(set), defaultdict(int)
    for r in rows[0]:
        name = r.bnf_name and r.bnf_name.strip(" ")
        if r.bnf_code is None:
            lacking[name] += 1
        elif name is not None:
            codes[name].add(r.bnf_code)
    got = {r.name: r for r in price_jobs.missing_code_repair(spark, odd_dir, scratch_dir).collect()}
    assert {n: r.rows for n, r in got.items()} == lacking
    for name, r in got.items():
        found = codes[name] if name is not None else set()
        assert (r.candidates, r.found_code) == (len(found), min(found) if len(found) == 1 else None)
    repaired = spark.read.parquet(os.path.join(scratch_dir, "prescribing"))
    filled = sum(r.rows for r in got.values() if r.found_code)
    assert filled and repaired.count() == len(rows[0])
    assert repaired.where("bnf_code is null").count() == sum(lacking.values()) - filled


def test_favoured_drugs(spark, odd_dir, rows):
    items = defaultdict(int)
    for r in latest(*rows):
        if r.bnf_code is not None and r.total_items is not None:
            items[r.year, r.practice, r.bnf_code[:9]] += r.total_items
    section = defaultdict(lambda: defaultdict(int))
    for (year, practice, chemical), n in items.items():
        section[year, chemical[:4]][practice] += n
    scores = defaultdict(list)
    for year, chemical in {(y, c) for y, _, c in items}:
        peers = {p: n for p, n in section[year, chemical[:4]].items() if n > 0}
        shares = {p: Fraction(items.get((year, p, chemical), 0), n) for p, n in peers.items()}
        if len(set(shares.values())) > 1:
            mean, spread = statistics.mean(shares.values()), statistics.pstdev(map(float, shares.values()))
            for p, s in shares.items():
                score = round(float(s - mean) / spread, 3)
                if score > 0:
                    scores[p, year].append((-score, chemical))
    got = defaultdict(list)
    for r in price_jobs.practice_drug_outliers(spark, odd_dir).orderBy("practice", "year", "rank").collect():
        got[r.practice, r.year].append((-r.score, r.chemical))
    assert got.keys() == scores.keys()
    differing = sum(got[k] != sorted(v)[:5] for k, v in scores.items())
    assert differing <= len(scores) // 200  # rounding may go either way at a tie


def test_price_savings(spark, odd_dir, rows, scratch_dir):
    sums = defaultdict(lambda: [0, 0])
    for r in latest(*rows):
        if r.total_quantity is not None and r.actual_cost is not None and len(r.bnf_code or "") == 15:
            s = sums[r.year, r.month, r.bnf_code[:9] + r.bnf_code[13:], r.practice]
            s[0], s[1] = s[0] + r.total_quantity, s[1] + r.actual_cost
    unit = defaultdict(list)
    for k, (q, c) in sums.items():
        if q > 0:
            unit[k[:3]].append(float(c) / float(q))
    got = price_jobs.price_savings_full_run(spark, odd_dir, scratch_dir).collect()
    assert len(got) == sum(map(len, unit.values()))
    for r in got:
        x = sorted(unit[r.date.year, r.date.month, r.drug])
        at = 0.1 * (len(x) - 1)
        target = x[int(at)] + (at - int(at)) * (x[min(int(at) + 1, len(x) - 1)] - x[int(at)])
        saving = float(r.cost) - float(r.quantity) * target
        assert math.isclose(r.target_price, target) and math.isclose(r.saving, max(saving, 0), abs_tol=2e-4)
    total = sum(r.saving for r in got)
    for name in ("by_drug", "by_practice", "by_region"):
        part = spark.read.parquet(os.path.join(scratch_dir, name)).agg({"saving": "sum"}).first()[0]
        assert math.isclose(part, total, rel_tol=1e-9)


def test_high_cost_proposal(spark, odd_dir, rows):
    sums = defaultdict(lambda: [0, 0])
    for r in rows[0]:
        if ((r.bnf_chapter, r.bnf_section) == (2, 12) and "statin" in (r.vmp_nm or "") and r.month in range(1, 13)
                and (r.year or 0) >= 2016 and None not in (r.bnf_code, r.total_quantity, r.actual_cost)):
            s = sums[r.bnf_code]
            s[0], s[1] = s[0] + r.total_quantity, s[1] + r.actual_cost
    costs = sorted((float(c) / float(q), code) for code, (q, c) in sums.items() if q > 0 and c > 0)
    _, least = max((b[0] / a[0], b[0]) for a, b in zip(costs, costs[1:]))
    got = price_jobs.statin_high_cost_proposal(spark, odd_dir).collect()
    assert {r.bnf_code: r.proposed for r in got} == {code: c >= least for c, code in costs}
    assert all(r.coded == r.bnf_code.startswith(STATIN.numerator_prefixes) for r in got)


def test_vintages(spark, odd_dir, rows):
    prefixes = spark.read.parquet(os.path.join(odd_dir, "measure_prefixes.parquet")).collect()
    months, expected = defaultdict(list), {}
    for r in rows[0]:
        if r.practice in rows[1] and r.year is not None and r.month in range(1, 13):
            months[r.year, r.month].append(r)
    measures = defaultdict(lambda: {"numerator": (), "denominator": ()})
    for p in prefixes:
        if None not in (p.measure, p.role, p.prefix):
            measures[p.measure][p.role] += (p.prefix,)
    for (year, month), own in months.items():
        for at in {r.published_at for r in own}:
            newest = {}
            for r in own:
                if r.published_at <= at:
                    newest[r.practice] = max(newest.get(r.practice, r.published_at), r.published_at)
            force = [r for r in own if r.bnf_code and newest.get(r.practice) == r.published_at]
            for name, role in measures.items():
                num, den = ([r.total_items or 0 for r in force if r.bnf_code.startswith(role[x])]
                            for x in ("numerator", "denominator"))
                if num or den:
                    expected[name, year, month, at] = (sum(num), sum(den))
    got = {(r.measure_name, r.date.year, r.date.month, r.published_at): (r.numerator_items, r.denominator_items)
           for r in price_jobs.measure_library_vintages(spark, odd_dir).collect() if r.measure_name}
    assert got == expected
