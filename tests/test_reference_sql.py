"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from rxpeer.plans import (
    analysis_jobs, analysis_sql, facts_sql, facts_table, full_runs, full_runs_sql, ingest_jobs, ingest_sql,
    measure_jobs, measure_sql,
)
from tests.rows import assert_same_rows


def _pairs():
    pairs = []
    for jobs, sql in ((measure_jobs, measure_sql), (analysis_jobs, analysis_sql),
                      (facts_table, facts_sql), (ingest_jobs, ingest_sql),
                      (full_runs, full_runs_sql)):
        for const in sorted(n for n in dir(sql) if n.endswith("_SQL") and not n.startswith("_")):
            name = const[:-4].lower()
            pairs.append(pytest.param(getattr(jobs, name), getattr(sql, const), id=name))
    return pairs


@pytest.mark.parametrize("job, sql", _pairs())
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


# The odd tables carry nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("job, sql", _pairs())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
