"""Jobs that write tables or run as streams: results, reruns and restarts."""

from __future__ import annotations

import datetime
import os
from functools import reduce

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.operators.measures import practice_measure
from rxpeer.operators.extract import extract
from rxpeer.operators.revisions import latest_revision
from rxpeer.plans import facts_table, full_runs, ingest_jobs, measure_jobs
from rxpeer.schemas import PRESCRIBING_COLUMNS, PRESCRIBING_SCHEMA
from rxpeer.sources import csv_text, versions
from rxpeer.sources.reports import read_csv_report
from rxpeer.spec import DESOGESTREL
from rxpeer.streaming import incremental, release_stream
from tests.rows import canon


def _bag(df, cols=None):
    from collections import Counter
    df = df.select(*(cols or df.columns))
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def test_full_run_writes_every_output_and_rerun_replaces(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "full")
    first = _bag(full_runs.desogestrel_full_run(spark, sf0001, out))
    again = _bag(full_runs.desogestrel_full_run(spark, sf0001, out))
    assert first == again
    expected = _bag(measure_jobs.desogestrel_registered_measure(spark, sf0001))
    assert first == expected
    for name in ("extract", "practice_measure", "spend_trend", "items_trend", "deciles",
                 "region_measure", "panel_belfast", "panel_south_eastern", "panel_western"):
        assert os.path.isdir(os.path.join(out, name)), name
    deciles = spark.read.parquet(os.path.join(out, "deciles"))
    assert _bag(deciles) == _bag(measure_jobs.desogestrel_deciles(spark, sf0001))


def test_unit_cost_report_round_trip(spark, sf0001, scratch_dir):
    table = measure_jobs.statin_unit_cost(spark, sf0001, scratch_dir)
    back = read_csv_report(spark, os.path.join(scratch_dir, "report_csv"), table.schema)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in table.collect()]
    codes = [r.bnf_code for r in back.collect()]
    assert codes[-1] is None or None not in codes   # the missing code sorts last


def test_latest_revision_merge_is_idempotent(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "facts")
    facts = spark.read.parquet(os.path.join(sf0001, "prescribing.parquet"))
    expected = _bag(latest_revision(facts))
    # Merge the releases in two parts, the later part first, then everything again.
    cut = F.col("published_at") >= F.lit("2015-01-01").cast("timestamp")
    facts_table.merge_releases(spark, path, facts.filter(cut))
    facts_table.merge_releases(spark, path, facts.filter(~cut))
    merged = facts_table.merge_releases(spark, path, facts)
    assert _bag(merged, list(PRESCRIBING_COLUMNS)) == expected


def test_facts_by_month_write_rewrites_only_republished_months(spark, sf0001, scratch_dir):
    first = _bag(facts_table.facts_by_month_write(spark, sf0001, scratch_dir))
    again = _bag(facts_table.facts_by_month_write(spark, sf0001, scratch_dir))
    assert first == again
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    invalid = quarantined.filter(F.col("month").between(1, 12) & F.col("year").isNotNull())
    assert invalid.count() == 0


def test_release_ingest_loads_each_file_once(spark, sf0001, scratch_dir):
    first = ingest_jobs.release_ingest(spark, sf0001, scratch_dir)
    n = first.count()
    again = ingest_jobs.release_ingest(spark, sf0001, scratch_dir)
    assert again.count() == n
    lines = spark.read.parquet(os.path.join(sf0001, "release_lines.parquet"))
    parsed = csv_text.parse_release_lines(lines)
    assert n == parsed.filter("is_good").count()
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert quarantine.count() == parsed.filter(~F.col("is_good")).count()


def test_register_merge_is_idempotent(spark, sf001, scratch_dir):
    report = _bag(ingest_jobs.register_refresh_merge(spark, sf001, scratch_dir))
    table = _bag(versions.read_current(spark, os.path.join(scratch_dir, "register")))
    again = _bag(ingest_jobs.register_refresh_merge(spark, sf001, scratch_dir))
    assert report == again
    assert table == _bag(versions.read_current(spark, os.path.join(scratch_dir, "register")))
    assert [v for v in os.listdir(os.path.join(scratch_dir, "register")) if v[0] == "v"] == ["version=1"]
    changes = {r[-1] for r in report}
    assert changes <= {"inserted", "kept", "updated", "unchanged"}


def _split_releases(spark, tables_dir, folder):
    """Write each release of the prescribing table as its own file, in publication order."""
    facts = pq.read_table(os.path.join(tables_dir, "prescribing.parquet"))
    releases = sorted(set(facts.column("published_at").to_pylist()))
    os.makedirs(folder)
    import pyarrow.compute as pc
    for i, ts in enumerate(releases):
        part = facts.filter(pc.equal(facts.column("published_at"), ts))
        pq.write_table(part, os.path.join(folder, f"release_{i:04d}.parquet"))
    return len(releases)


def test_incremental_measure_equals_batch_measure(spark, sf0001, scratch_dir):
    source = os.path.join(scratch_dir, "arrivals")
    _split_releases(spark, sf0001, source)
    out = os.path.join(scratch_dir, "incremental")
    # Several micro-batches, a stop, a restart and a replayed release.
    q = incremental.start_incremental_measure(spark, source, out, max_files_per_trigger=7)
    q.awaitTermination()
    q = incremental.start_incremental_measure(spark, source, out, max_files_per_trigger=7)
    q.awaitTermination()
    facts = spark.read.parquet(os.path.join(sf0001, "prescribing.parquet"))
    expected = practice_measure(extract(latest_revision(facts), DESOGESTREL), DESOGESTREL)
    got = incremental.current_measure(spark, out)
    assert _bag(got) == _bag(expected)
    replay = os.path.join(source, "release_0003.parquet")
    os.link(replay, os.path.join(source, "release_replayed.parquet"))
    q = incremental.start_incremental_measure(spark, source, out, max_files_per_trigger=7)
    q.awaitTermination()
    assert _bag(incremental.current_measure(spark, out)) == _bag(expected)


def test_release_stream_matches_batch_ingest(spark, sf0001, scratch_dir):
    lines = pq.read_table(os.path.join(sf0001, "release_lines.parquet"))
    source = os.path.join(scratch_dir, "lines")
    os.makedirs(source)
    # Lines arrive in three files, the first holding data lines without their headers.
    import pyarrow.compute as pc
    no = lines.column("line_no")
    pq.write_table(lines.filter(pc.greater(no, 200)), os.path.join(source, "a.parquet"))
    pq.write_table(lines.filter(pc.less_equal(no, 200)), os.path.join(source, "b.parquet"))
    pq.write_table(lines.filter(pc.equal(no, 5)), os.path.join(source, "c.parquet"))
    out = os.path.join(scratch_dir, "stream")
    q = release_stream.start_release_stream(spark, source, out, max_files_per_trigger=1)
    q.awaitTermination()
    got = release_stream.loaded_rows(spark, out)
    all_lines = spark.read.parquet(os.path.join(sf0001, "release_lines.parquet"))
    identical = (csv_text.resent_file_check(all_lines).filter("identical").select("file_name"))
    expected = csv_text.good_release_rows(csv_text.parse_release_lines(all_lines)).join(
        identical, "file_name", "left_anti")
    assert _bag(got) == _bag(expected.select(*got.columns))


PART_COLUMNS = ("practice", "year", "month", "bnf_code", "total_items", "published_at")


def _release_rows(spark, rows, levels=(None,) * 4):
    """Prescribing rows made up for the test; the columns not given are null."""
    names = [f.name for f in PRESCRIBING_SCHEMA]
    fixed = dict(zip(("bnf_chapter", "bnf_section", "bnf_paragraph", "bnf_subparagraph"), levels))
    full = [tuple((fixed | dict(zip(PART_COLUMNS, r))).get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, PRESCRIBING_SCHEMA)


def test_a_release_in_several_parts_keeps_every_row(spark, scratch_dir):
    day = datetime.datetime(2014, 3, 1)
    brand = (1, 2014, 1, "0703021Q0BBAAAA", 1, day)
    generic = (1, 2014, 1, "0703021Q0AAAAAA", 9, day)
    path = os.path.join(scratch_dir, "facts")
    for part in ([brand], [generic, generic], [brand], [(None, None, None, "x", 2, day)]):
        merged = facts_table.merge_releases(spark, path, _release_rows(spark, part))
    assert sorted(r.total_items for r in merged.collect()) == [1, 2, 9, 9]
    later = (1, 2014, 1, "0703021Q0AAAAAA", 4, day + datetime.timedelta(90))
    facts_table.merge_releases(spark, path, _release_rows(spark, [later]))
    merged = facts_table.merge_releases(spark, path, _release_rows(spark, [brand]))
    assert sorted(r.total_items for r in merged.collect()) == [2, 4]


def test_equal_rows_of_a_release_in_different_files_all_count(spark, scratch_dir):
    day = datetime.datetime(2014, 3, 1)
    row, others = (1, 2014, 1, "a", 3, day), [(p, 2014, 1, "a", 5, day) for p in (2, 3, 4)]

    def files(*numbers):
        return reduce(DataFrame.unionByName, (
            _release_rows(spark, [row, others[i]]).withColumn("source_file", F.lit(name)) for name, i in numbers))

    path = os.path.join(scratch_dir, "facts")
    # Two files at once, a third one later, and the first and third again under other names.
    for batch in (files(("a", 0), ("b", 1)), files(("c", 2)), files(("d", 0), ("e", 2), ("f", 2))):
        merged = facts_table.merge_releases(spark, path, batch)
    assert sorted(r.total_items for r in merged.collect()) == [3, 3, 3, 5, 5, 5]


def test_a_merge_reads_only_the_months_it_touches(spark, scratch_dir):
    day = datetime.datetime(2014, 3, 1)
    path = os.path.join(scratch_dir, "facts")
    facts_table.merge_releases(spark, path, _release_rows(
        spark, [(1, 2014, m, "a", m, day) for m in range(1, 5)] + [(1, None, 2, "a", 7, day)]))
    months = spark.createDataFrame([(2014, 2), (None, 2)], "year int, month int").collect()
    stored = spark.read.schema(facts_table.STORED_SCHEMA).parquet(path).where(facts_table.in_months(months))
    assert sorted(r.total_items for r in stored.collect()) == [2, 7]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and len(stored.inputFiles()) >= 2


def test_month_write_follows_late_rows_of_an_equal_or_older_release(spark, scratch_dir):
    day = datetime.datetime(2014, 3, 1)
    rows = [(1, 2014, 1, "a", 1, day)]
    facts_table.write_by_month(spark, _release_rows(spark, rows), scratch_dir)
    rows += [(2, 2014, 1, "a", 5, day), (3, 2014, 1, "a", 7, day - datetime.timedelta(20))]
    month = facts_table.write_by_month(spark, _release_rows(spark, rows), scratch_dir).first()
    assert (month["rows"], month["total_items"]) == (3, 13)


def test_incremental_measure_over_split_and_emptied_months(spark, scratch_dir):
    day = datetime.datetime(2014, 3, 1)
    source, out = (os.path.join(scratch_dir, x) for x in ("source", "out"))

    def arrive(rows, levels):
        _release_rows(spark, rows, levels).coalesce(1).write.mode("append").parquet(source)
        incremental.start_incremental_measure(spark, source, out).awaitTermination()
        return incremental.current_measure(spark, out).collect()

    pill, statin = (7, 3, 2, 1), (2, 12, 0, 0)
    arrive([(1, 2014, 1, "0703021Q0BBAAAA", 1, day)], pill)
    rows = arrive([(1, 2014, 1, "0703021Q0AAAAAA", 9, day)], pill)
    assert [r.measure for r in rows] == [10.0]
    # The reissue has no row of the measure, so the month becomes empty.
    assert arrive([(1, 2014, 1, "0212000B0AAAAAA", 3, day + datetime.timedelta(90))], statin) == []


def test_an_upsert_reads_its_batch_three_times(spark, scratch_dir):
    day, later = datetime.datetime(2014, 3, 1), datetime.datetime(2014, 6, 1)
    brand, generic = "0703021Q0BBAAAA", "0703021Q0AAAAAA"
    upsert = incremental.MeasureUpserter(os.path.join(scratch_dir, "out"), DESOGESTREL)
    passes, seen = [], []

    def arrive(name, rows):
        read = spark.sparkContext.accumulator(0)
        rows = _release_rows(spark, rows, (7, 3, 2, 1))
        seen.append(rows)

        def counted(row):
            read.add(1)
            return row

        batch = spark.createDataFrame(rows.rdd.map(counted), PRESCRIBING_SCHEMA)
        upsert(batch.withColumn("source_file", F.lit(name)), len(seen))
        passes.append(read.value / max(1, rows.count()))
        facts = latest_revision(reduce(DataFrame.unionByName, seen))
        assert _bag(incremental.current_measure(spark, os.path.join(scratch_dir, "out"))) == _bag(
            practice_measure(extract(facts, DESOGESTREL), DESOGESTREL))

    # A repeated row, missing keys and codes, a month that is none, and a release with its reissue.
    arrive("a", [(1, 2014, 1, brand, 1, day), (1, 2014, 1, brand, 1, day), (None, 2014, 1, generic, 3, day),
                 (1, 2014, 1, None, None, day), (2, 2014, 13, brand, 2, day), (2, None, 1, brand, 2, day),
                 (3, 2014, 2, brand, 5, day), (3, 2014, 2, generic, 7, later)])
    arrive("b", [])
    arrive("c", [(None, 2014, 1, brand, 4, later), (2, 2014, 13, brand, 6, later), (4, 2014, 2, brand, 1, day)])
    assert passes == [3, 0, 3]


def test_latest_revision_job_follows_a_growing_release(spark, scratch_dir):
    day = datetime.datetime(2014, 3, 1)
    tables, out = (os.path.join(scratch_dir, x) for x in ("tables", "out"))

    def run(*rows):
        _release_rows(spark, rows).write.mode("overwrite").parquet(os.path.join(tables, "prescribing.parquet"))
        got = facts_table.prescribing_latest_revision(spark, tables, out)
        return sorted((r.practice or 0, r.total_items) for r in got.collect())

    a, b = (1, 2014, 1, "a", 1, day), (1, 2014, 1, "b", 2, day)
    undated = (None, None, None, "x", 7, day)
    assert run(a) == [(1, 1)]
    assert run(a, b, b, undated) == [(0, 7), (1, 1), (1, 2), (1, 2)]      # the release grew; a repeat stays
    assert run(a, b, b, undated) == [(0, 7), (1, 1), (1, 2), (1, 2)]
    reissue = (1, 2014, 1, "a", 5, day + datetime.timedelta(90))
    assert run(a, b, b, undated, reissue) == [(0, 7), (1, 5)]


def test_an_interrupted_write_leaves_the_version_before(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    assert versions.read_current(spark, path) is None
    versions.write_next(spark.range(3), path)
    half = os.path.join(path, "version=2")
    spark.range(1).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))  # as if the job had died before it was done
    assert versions.read_current(spark, path).count() == 3
    versions.write_next(versions.read_current(spark, path).union(spark.range(2)), path)
    assert versions.read_current(spark, path).count() == 5


def test_release_stream_leaves_no_stale_rows(spark, scratch_dir):
    # Made-up release files: f's header comes last, and g's resent copy before g itself.
    header = "practice,year,month,bnf_code,total_items"
    source, out = (os.path.join(scratch_dir, x) for x in ("source", "out"))

    def arrive(*lines):
        spark.createDataFrame(lines, "file_name string, line_no bigint, line string").coalesce(1).write.mode(
            "append").parquet(source)
        release_stream.start_release_stream(spark, source, out).awaitTermination()
        return (sorted((r.file_name, r.line_no) for r in release_stream.loaded_rows(spark, out).collect()),
                sorted((r.file_name, r.line_no) for r in release_stream.quarantined_lines(spark, out).collect()))

    copy = [(1, header), (2, "7,2014,1,a,3"), (3, "7,2014,1,b")]
    assert arrive(("f.csv", 2, "1,2014,1,x,1"), *(("g_resend.csv", n, t) for n, t in copy)) == (
        [("g_resend.csv", 2)], [("f.csv", 2), ("g_resend.csv", 3)])
    assert arrive(("f.csv", 1, header), *(("g.csv", n, t) for n, t in copy)) == (
        [("f.csv", 2), ("g.csv", 2)], [("g.csv", 3)])
