"""Reference SQL (DuckDB dialect) for the facts-table jobs, used by the tests.

Each constant states what one job of facts_table returns, over views named
after the input tables.
"""

# Rows of each practice-month's latest release; a null part of the key is its own value.
_LATEST = """latest AS (
  SELECT * FROM prescribing
  QUALIFY published_at = max(published_at) OVER (PARTITION BY practice, year, month)
)"""

PRESCRIBING_LATEST_REVISION_SQL = f"""WITH {_LATEST}
SELECT practice, year, month, bnf_code, bnf_name, vmp_nm, amp_nm, bnf_chapter, bnf_section,
       bnf_paragraph, bnf_subparagraph, total_items, total_quantity, actual_cost, published_at
FROM latest"""

FACTS_BY_MONTH_WRITE_SQL = f"""WITH {_LATEST},
dated AS (
  SELECT *, make_date(year, month, 1) AS date FROM latest
  WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
)
SELECT date, count(*) AS rows, count(DISTINCT practice) AS practices,
       sum(total_items) AS total_items, sum(actual_cost) AS actual_cost,
       max(published_at) AS published_at
FROM dated GROUP BY date"""
