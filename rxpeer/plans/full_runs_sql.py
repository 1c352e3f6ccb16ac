"""Reference SQL (DuckDB dialect) for the whole jobs, used by the tests."""

PATIENT_RATE_FULL_RUN_SQL = """WITH latest AS (
  SELECT * FROM prescribing
  QUALIFY published_at = max(published_at) OVER (PARTITION BY practice, year, month)
),
listed AS (
  SELECT l.*, p.LCG, make_date(l.year, l.month, 1) AS date
  FROM list_sizes l JOIN practices p ON l.practice = p.PracNo
  WHERE l.month BETWEEN 1 AND 12
),
grouped AS (
  SELECT practice, year, month, 'all' AS drug_group, total_items, actual_cost FROM latest
  UNION ALL
  SELECT practice, year, month, 'desogestrel', total_items, actual_cost FROM latest
  WHERE bnf_chapter = 7 AND bnf_section = 3 AND bnf_paragraph = 2 AND bnf_subparagraph = 1
    AND starts_with(bnf_code, '0703021Q0')
  UNION ALL
  SELECT practice, year, month, 'statin', total_items, actual_cost FROM latest
  WHERE bnf_chapter = 2 AND bnf_section = 12 AND contains(vmp_nm, 'statin')
),
sums AS (
  SELECT practice, year, month, drug_group, sum(total_items) AS items, sum(actual_cost) AS spend
  FROM grouped GROUP BY ALL
)
SELECT l.practice, l.date, g.drug_group, l.LCG, l.patients, coalesce(s.items, 0) AS items,
       coalesce(s.spend, 0) AS spend,
       CASE WHEN l.patients > 0 THEN 1000.0::DOUBLE * coalesce(s.items, 0) / l.patients END AS items_per_1000,
       CASE WHEN l.patients > 0 THEN 1000.0::DOUBLE * coalesce(s.spend, 0)::DOUBLE / l.patients END AS spend_per_1000
FROM listed l CROSS JOIN (VALUES ('all'), ('desogestrel'), ('statin')) g(drug_group)
LEFT JOIN sums s ON s.practice = l.practice AND s.year = l.year AND s.month = l.month
                AND s.drug_group = g.drug_group
WHERE l.date > DATE '2013-05-01'"""
