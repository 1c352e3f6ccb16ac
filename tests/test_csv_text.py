"""Raw CSV line parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from rxpeer.schemas import RELEASE_FIELD_TYPES
from rxpeer.sources import csv_text

INT_RANGES = {"practice": 2 ** 63, "total_items": 2 ** 63}


def split_line(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def value(raw: str | None, na_is_null: bool = True):
    if raw is None or raw in ("", '""') or (na_is_null and raw == "NA"):
        return None
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        return raw[1:-1].replace('""', '"')
    return raw


def typed(name: str, text: str | None):
    """(ok, value) for one field under its column type."""
    if text is None:
        return True, None
    dtype = RELEASE_FIELD_TYPES[name].simpleString()
    if dtype in ("int", "bigint"):
        if not re.fullmatch(r"\s*[+-]?\d+\s*", text):
            return False, None
        v = int(text)
        limit = 2 ** 31 if dtype == "int" else 2 ** 63
        return (-limit <= v < limit), v
    if dtype.startswith("decimal"):
        try:
            v = Decimal(text.strip())
        except InvalidOperation:
            return False, None
        return v.is_finite(), v
    return True, text


def brute_force_release(rows):
    """{(file, line_no): parsed dict or None for a bad line} over the non-blank data lines."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line[:-1] if line.endswith("\r") else line
    out = {}
    for f, lines in files.items():
        header = None
        if 1 in lines:
            header = [h.strip().replace('"', "").strip().lower() for h in split_line(lines[1])]
        for n, text in lines.items():
            if n == 1 or text == "":
                continue
            fields = split_line(text)
            if header is None or len(fields) != len(header):
                out[(f, n)] = None
                continue
            rec, good = {}, True
            for name in RELEASE_FIELD_TYPES:
                raw = fields[header.index(name)] if name in header else None
                ok, v = typed(name, value(raw))
                good = good and ok
                rec[name] = v
            out[(f, n)] = rec if good else None
    return out


def _lines(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "release_lines.parquet")).to_pylist()
    return [(r["file_name"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_parsing_matches_brute_force(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = brute_force_release(_lines(tables_dir))
    lines = spark.read.parquet(os.path.join(tables_dir, "release_lines.parquet"))
    parsed = csv_text.parse_release_lines(lines).collect()
    got = {(r.file_name, r.line_no): r for r in parsed}
    assert set(got) == set(expected)
    for key, rec in expected.items():
        row = got[key]
        assert row.is_good == (rec is not None), (key, row.reason)
        if rec is not None:
            for name, v in rec.items():
                g = getattr(row, name)
                if isinstance(v, Decimal):
                    scale = RELEASE_FIELD_TYPES[name].scale
                    assert g == v.quantize(Decimal(1).scaleb(-scale)), (key, name)
                else:
                    assert g == v, (key, name, g, v)


def test_validation_counts_agree_with_parse(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "release_lines.parquet"))
    val = {r.file_name: r for r in csv_text.release_file_validation(lines).collect()}
    expected = brute_force_release(_lines(sf001))
    for f, r in val.items():
        mine = [k for k in expected if k[0] == f]
        assert r.data_lines == len(mine)
        assert r.bad_lines == sum(expected[k] is None for k in mine)
        assert r.good_lines == r.data_lines - r.bad_lines


def test_register_csv_quirks(spark):
    # Made-up register lines with the quirks of real files.
    rows = [
        ("reg.csv", 1, "PracNo,PracticeName,Address1,Address2,Address3,Postcode,LCG"),
        ("reg.csv", 2, '1,Alpha & Partners,"UNIT 1, THE MILL",HIGH STREET,,ZZ1 1ZZ,Belfast'),
        ("reg.csv", 3, "2,NULL,THE SURGERY,MAIN ROAD, NEWTOWN,ZZ2 2ZZ,South Eastern"),
        ("reg.csv", 4, '3,"Say ""Hi""",A,B,C,D'),
        ("reg.csv", 5, "x4,N,A,B,C,D,Western"),
        ("reg.csv", 6, "1,Alpha Moved,NEW,HIGH STREET,,ZZ1 1ZZ,Belfast"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = csv_text.parse_register_lines(lines)
    snap = {r.PracNo: r for r in csv_text.register_snapshot(parsed).collect()}
    assert set(snap) == {1, 2}
    assert snap[1].PracticeName == "Alpha Moved"      # the highest line_no wins
    assert snap[2].PracticeName == "NULL"             # the sentinel text is kept
    assert snap[2].Address3 == " NEWTOWN"             # a leading space is kept
    bad = {r.line_no: r.reason for r in csv_text.bad_register_lines(parsed).collect()}
    assert set(bad) == {4, 5}
    first = csv_text.register_snapshot(csv_text.parse_register_lines(
        lines.filter("line_no <= 3"))).orderBy("PracNo").first()
    assert first.Address1 == "UNIT 1, THE MILL" and first.Address3 is None


def test_resent_file_check_brute_force(spark, sf001):
    rows = _lines(sf001)
    files = {}
    for f, n, line in rows:
        files.setdefault(f, set()).add((n, line[:-1] if line.endswith("\r") else line))
    lines = spark.read.parquet(os.path.join(sf001, "release_lines.parquet"))
    got = {r.file_name: r for r in csv_text.resent_file_check(lines).collect()}
    resent = [f for f in files if f.endswith("_resend.csv")]
    assert set(got) == set(resent)
    for f in resent:
        orig = f[: -len("_resend.csv")] + ".csv"
        assert got[f].original_present == (orig in files)
        assert got[f].identical == (orig in files and files[orig] == files[f])
        assert got[f].lines == len(files[f])
