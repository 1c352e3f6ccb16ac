"""Reference SQL (DuckDB dialect) for the analysis jobs, used by the tests.

Each constant states what one job of analysis_jobs returns, over views named
after the input tables.
"""

from rxpeer.plans.measure_sql import (
    _DATED, _DESOGESTREL_EXTRACT, _DESOGESTREL_REGISTERED, _STATIN_CODED, _STATIN_EXTRACT,
    _STATIN_REGISTERED, _deciles, _region, _strict, exact_round, share_sql,
)

DESOGESTREL_PRESENTATION_MIX_SQL = f"""WITH {_DESOGESTREL_EXTRACT.strip()},
per AS (
  SELECT date, bnf_code, sum(total_items) AS items FROM extract
  WHERE starts_with(bnf_code, '0703021Q0') GROUP BY date, bnf_code
),
tot AS (SELECT date, sum(items) AS month_items FROM per GROUP BY date)
SELECT per.date, per.bnf_code, per.items, tot.month_items,
       {share_sql('per.items', 'tot.month_items')} AS share
FROM per JOIN tot USING (date)"""

_SAVINGS = f"""{_DESOGESTREL_EXTRACT.strip()},
counted AS (SELECT * FROM extract WHERE total_quantity IS NOT NULL AND actual_cost IS NOT NULL),
price AS (
  SELECT date, CASE WHEN sum(total_quantity) <> 0
                    THEN CAST(sum(actual_cost) AS DOUBLE) / CAST(sum(total_quantity) AS DOUBLE) END AS generic_price
  FROM counted WHERE starts_with(bnf_code, '0703021Q0AA') GROUP BY date
),
brand AS (
  SELECT practice, date, sum(total_quantity) AS brand_quantity, sum(actual_cost) AS brand_cost
  FROM counted WHERE starts_with(bnf_code, '0703021Q0BB') GROUP BY practice, date
),
savings AS (
  SELECT b.practice, b.date, b.brand_quantity, b.brand_cost, p.generic_price,
         round_even(CAST(b.brand_cost AS DOUBLE) - CAST(b.brand_quantity AS DOUBLE) * p.generic_price, 2) AS saving
  FROM brand b LEFT JOIN price p USING (date)
)"""

DESOGESTREL_POTENTIAL_SAVINGS_SQL = "WITH " + _SAVINGS + "\nSELECT * FROM savings"
REGION_POTENTIAL_SAVINGS_SQL = "WITH " + _SAVINGS + """
SELECT r.LCG, s.date, count(*) AS practices, sum(s.brand_cost) AS brand_cost, sum(s.saving) AS saving
FROM savings s JOIN practices r ON s.practice = r.PracNo GROUP BY r.LCG, s.date"""


# Each row's cost at generic price is quantity × generic cost / generic quantity to 6 places,
# rounded half away from zero, in whole millionths; sums of these are exact.
_AT_GENERIC_MICROS = """(sign(CAST(quantity * 1000 AS HUGEINT) * CAST(g_cost * 100 AS HUGEINT))
  * ((2 * abs(CAST(quantity * 1000 AS HUGEINT) * CAST(g_cost * 100 AS HUGEINT) * 10000)
      + CAST(g_qty * 1000 AS HUGEINT)) // (2 * CAST(g_qty * 1000 AS HUGEINT))))"""

STATIN_POTENTIAL_SAVINGS_SQL = f"""WITH {_STATIN_EXTRACT.strip()},
counted AS (SELECT * FROM extract
            WHERE bnf_code IS NOT NULL AND total_quantity IS NOT NULL AND actual_cost IS NOT NULL),
per_code AS (
  SELECT practice, date, bnf_code, sum(total_quantity) AS quantity, sum(actual_cost) AS cost
  FROM counted GROUP BY practice, date, bnf_code
),
prices AS (
  SELECT date, bnf_code AS equivalent, sum(quantity) AS g_qty, sum(cost) AS g_cost
  FROM per_code GROUP BY date, bnf_code HAVING sum(quantity) <> 0
),
high AS (
  SELECT *, CASE WHEN length(bnf_code) = 15
                 THEN substr(bnf_code, 1, 9) || 'AA' || substr(bnf_code, 14, 2) || substr(bnf_code, 14, 2)
            END AS equivalent
  FROM per_code
  WHERE len(list_filter([{_STATIN_CODED}], lambda x: starts_with(bnf_code, x))) > 0
),
priced AS (
  SELECT h.*, p.g_qty, p.g_cost FROM high h
  LEFT JOIN prices p ON p.date = h.date AND p.equivalent = h.equivalent
),
agg AS (
  SELECT practice, date, sum(quantity) AS high_cost_quantity, sum(cost) AS high_cost_spend,
         sum(CASE WHEN g_qty IS NOT NULL THEN CAST(cost * 100 AS HUGEINT) ELSE 0 END) AS priced_cents,
         sum(CASE WHEN g_qty IS NOT NULL THEN {_AT_GENERIC_MICROS} ELSE 0 END) AS at_micros,
         sum(CASE WHEN g_qty IS NULL THEN cost ELSE 0 END) AS unpriced_spend
  FROM priced GROUP BY practice, date
)
SELECT practice, date, high_cost_quantity, high_cost_spend,
       {exact_round('at_micros', '1000000', 0, 0, 2)} AS generic_equivalent_cost, unpriced_spend,
       {exact_round('priced_cents * 10000 - at_micros', '1000000', 0, 0, 2)} AS saving
FROM agg"""

STATIN_REGION_POTENTIAL_SAVINGS_SQL = f"""WITH s AS ({STATIN_POTENTIAL_SAVINGS_SQL})
SELECT r.LCG, s.date, count(*) AS practices, sum(s.high_cost_spend) AS high_cost_spend,
       sum(s.saving) AS saving
FROM s JOIN practices r ON s.practice = r.PracNo GROUP BY r.LCG, s.date"""


_FACT_COLUMNS = """practice, year, month, bnf_code, bnf_name, vmp_nm, amp_nm, bnf_chapter, bnf_section,
       bnf_paragraph, bnf_subparagraph, total_items, total_quantity, actual_cost, published_at"""

INVALID_MONTH_ROWS_SQL = f"""
SELECT {_FACT_COLUMNS} FROM prescribing
WHERE year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12"""

CODE_HIERARCHY_MISMATCH_SQL = f"""
SELECT {_FACT_COLUMNS} FROM prescribing
WHERE bnf_code IS NOT NULL AND (
  length(bnf_code) < 7 OR NOT regexp_matches(left(bnf_code, 7), '^[0-9]{{7}}$')
  OR (CASE WHEN regexp_matches(left(bnf_code, 7), '^[0-9]{{7}}$') THEN
        coalesce(bnf_chapter <> CAST(substr(bnf_code, 1, 2) AS INTEGER), false)
        OR coalesce(bnf_section <> CAST(substr(bnf_code, 3, 2) AS INTEGER), false)
        OR coalesce(bnf_paragraph <> CAST(substr(bnf_code, 5, 2) AS INTEGER), false)
        OR coalesce(bnf_subparagraph <> CAST(substr(bnf_code, 7, 1) AS INTEGER), false)
      ELSE false END))"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_FACT_COLUMNS}, count(*) AS copies FROM prescribing
GROUP BY ALL HAVING count(*) > 1"""

PRACTICE_MONTH_TOTALS_SQL = f"""WITH {_DATED.strip()}
SELECT practice, date, count(*) AS rows, {_strict('total_items')}, {_strict('total_quantity')},
       {_strict('actual_cost')}
FROM dated WHERE date IS NOT NULL GROUP BY practice, date"""

FACTS_QUALITY_PROFILE_SQL = """
WITH p AS (SELECT * FROM prescribing), n AS (SELECT count(*) AS rows FROM p)
SELECT 'practice' AS column_name, n.rows, (SELECT count(*) FROM p WHERE practice IS NULL) AS nulls, 0 AS sentinels, 0 AS out_of_range FROM n
UNION ALL SELECT 'year', n.rows, (SELECT count(*) FROM p WHERE year IS NULL), 0, 0 FROM n
UNION ALL SELECT 'month', n.rows, (SELECT count(*) FROM p WHERE month IS NULL), 0, (SELECT count(*) FROM p WHERE month NOT BETWEEN 1 AND 12) FROM n
UNION ALL SELECT 'bnf_code', n.rows, (SELECT count(*) FROM p WHERE bnf_code IS NULL), (SELECT count(*) FROM p WHERE bnf_code IN ('NULL', 'NA')), 0 FROM n
UNION ALL SELECT 'bnf_name', n.rows, (SELECT count(*) FROM p WHERE bnf_name IS NULL), (SELECT count(*) FROM p WHERE bnf_name IN ('NULL', 'NA')), 0 FROM n
UNION ALL SELECT 'vmp_nm', n.rows, (SELECT count(*) FROM p WHERE vmp_nm IS NULL), (SELECT count(*) FROM p WHERE vmp_nm IN ('NULL', 'NA')), 0 FROM n
UNION ALL SELECT 'amp_nm', n.rows, (SELECT count(*) FROM p WHERE amp_nm IS NULL), (SELECT count(*) FROM p WHERE amp_nm IN ('NULL', 'NA')), 0 FROM n
UNION ALL SELECT 'bnf_chapter', n.rows, (SELECT count(*) FROM p WHERE bnf_chapter IS NULL), 0, 0 FROM n
UNION ALL SELECT 'bnf_section', n.rows, (SELECT count(*) FROM p WHERE bnf_section IS NULL), 0, 0 FROM n
UNION ALL SELECT 'bnf_paragraph', n.rows, (SELECT count(*) FROM p WHERE bnf_paragraph IS NULL), 0, 0 FROM n
UNION ALL SELECT 'bnf_subparagraph', n.rows, (SELECT count(*) FROM p WHERE bnf_subparagraph IS NULL), 0, 0 FROM n
UNION ALL SELECT 'total_items', n.rows, (SELECT count(*) FROM p WHERE total_items IS NULL), 0, (SELECT count(*) FROM p WHERE total_items < 0) FROM n
UNION ALL SELECT 'total_quantity', n.rows, (SELECT count(*) FROM p WHERE total_quantity IS NULL), 0, (SELECT count(*) FROM p WHERE total_quantity < 0) FROM n
UNION ALL SELECT 'actual_cost', n.rows, (SELECT count(*) FROM p WHERE actual_cost IS NULL), 0, (SELECT count(*) FROM p WHERE actual_cost < 0) FROM n
UNION ALL SELECT 'published_at', n.rows, (SELECT count(*) FROM p WHERE published_at IS NULL), 0, 0 FROM n"""

REGISTER_QUALITY_REPORT_SQL = """
WITH flagged AS (
  SELECT PracNo, list_filter([
    CASE WHEN PracticeName IS NULL OR PracticeName = 'NULL' THEN 'null_name' END,
    CASE WHEN Address3 IS NULL OR Address3 = '' THEN 'blank_address3' END,
    CASE WHEN starts_with(PracticeName, ' ') OR starts_with(Address1, ' ') OR starts_with(Address2, ' ')
           OR starts_with(Address3, ' ') OR starts_with(Postcode, ' ') OR starts_with(LCG, ' ')
         THEN 'leading_space' END,
    CASE WHEN LCG IS NULL OR trim(LCG) NOT IN ('Belfast', 'Northern', 'Southern', 'Western', 'South Eastern')
         THEN 'lcg_unknown' END,
    CASE WHEN LCG <> trim(LCG) THEN 'lcg_untrimmed' END], lambda x: x IS NOT NULL) AS issues
  FROM practices
)
SELECT * FROM flagged WHERE len(issues) > 0"""

PRACTICE_LIFECYCLE_SQL = f"""WITH {_DATED.strip()},
d AS (SELECT * FROM dated WHERE date IS NOT NULL AND practice IS NOT NULL),
per AS (SELECT practice, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS months
        FROM d GROUP BY practice)
SELECT per.*, per.practice IN (SELECT PracNo FROM practices) AS registered,
       first_date > (SELECT min(date) FROM d) AS open_in_span,
       last_date < (SELECT max(date) FROM d) AS closed_in_span
FROM per"""

UNREGISTERED_PRACTICE_ACTIVITY_SQL = f"""WITH {_DATED.strip()}
SELECT practice, count(*) AS rows, count(DISTINCT date) AS months, min(date) AS first_date,
       max(date) AS last_date, sum(total_items) AS total_items, sum(actual_cost) AS actual_cost
FROM dated
WHERE practice IS NULL OR practice NOT IN (SELECT PracNo FROM practices)
GROUP BY practice"""

RELEASE_REVISION_LOG_SQL = """
WITH per AS (
  SELECT year, month, published_at, count(*) AS rows, count(DISTINCT practice) AS practices,
         coalesce(sum(total_items), 0) AS total_items, coalesce(sum(actual_cost), 0) AS actual_cost
  FROM prescribing GROUP BY year, month, published_at
)
SELECT year, month, published_at,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY published_at) AS INTEGER) AS revision,
       row_number() OVER (PARTITION BY year, month ORDER BY published_at) > 1 AS is_reissue,
       rows, practices, total_items, actual_cost
FROM per"""

REISSUE_REVISION_IMPACT_SQL = f"""
WITH rel AS (
  SELECT practice, year, month, published_at, {_strict('total_items')}, {_strict('actual_cost')}
  FROM prescribing WHERE practice IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY practice, year, month, published_at
),
pm AS (
  SELECT practice, year, month, min(published_at) AS first_published_at,
         max(published_at) AS latest_published_at, count(*) AS n
  FROM rel GROUP BY practice, year, month
)
SELECT pm.practice, pm.year, pm.month, first_published_at, latest_published_at,
       f.total_items AS first_items, l.total_items AS latest_items,
       l.total_items - f.total_items AS items_change,
       f.actual_cost AS first_cost, l.actual_cost AS latest_cost
FROM pm
JOIN rel f ON f.practice = pm.practice AND f.year = pm.year AND f.month = pm.month
          AND f.published_at = pm.first_published_at
JOIN rel l ON l.practice = pm.practice AND l.year = pm.year AND l.month = pm.month
          AND l.published_at = pm.latest_published_at
WHERE pm.n >= 2"""

TOP_SPEND_PRESENTATIONS_SQL = f"""WITH {_DATED.strip()},
per AS (SELECT date, bnf_code, sum(actual_cost) AS actual_cost FROM dated
        WHERE date IS NOT NULL AND bnf_code IS NOT NULL GROUP BY date, bnf_code),
ranked AS (SELECT date, CAST(row_number() OVER (PARTITION BY date
                  ORDER BY actual_cost DESC NULLS LAST, bnf_code) AS INTEGER) AS rank, bnf_code, actual_cost
           FROM per)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_BRAND_SPEND_PRACTICES_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
ranked AS (SELECT LCG, date, CAST(row_number() OVER (PARTITION BY LCG, date
                  ORDER BY numerator_spend DESC NULLS LAST, practice) AS INTEGER) AS rank,
                  practice, numerator_spend, measure FROM registered)
SELECT * FROM ranked WHERE rank <= 5"""

REGION_RANK_BY_MONTH_SQL = f"""WITH region AS (
{_region(_DESOGESTREL_REGISTERED).replace(' ORDER BY date', '')}
)
SELECT date, LCG, measure,
       CAST(rank() OVER (PARTITION BY date ORDER BY measure DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY date) AS INTEGER) AS regions
FROM region WHERE measure IS NOT NULL"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
prev AS (SELECT practice, date, measure,
                lag(date) OVER (PARTITION BY practice ORDER BY date) AS previous_date,
                lag(measure) OVER (PARTITION BY practice ORDER BY date) AS previous_measure
         FROM registered)
SELECT practice, date, measure, previous_date, previous_measure,
       round_even(CAST(measure AS DECIMAL(18,3)) - CAST(previous_measure AS DECIMAL(18,3)), 3) AS change,
       CAST(date_diff('month', previous_date, date) AS INTEGER) AS months_since
FROM prev"""

PRACTICE_TREND_SLOPE_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
pts AS (SELECT practice, CAST(date_diff('month', DATE '2013-06-01', date) AS DOUBLE) AS x, measure AS y
        FROM registered WHERE measure IS NOT NULL)
SELECT practice, count(*) AS points,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM pts GROUP BY practice HAVING count(*) >= 3"""

PRACTICE_SWITCH_MONTH_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
r AS (SELECT practice, date, measure,
             max(measure) OVER (PARTITION BY practice ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_before
      FROM registered WHERE measure IS NOT NULL),
hits AS (SELECT * FROM r WHERE measure < 10 AND peak_before >= 50),
firsts AS (SELECT practice, min(date) AS switch_date FROM hits GROUP BY practice)
SELECT f.practice, f.switch_date, h.peak_before, h.measure AS measure_at_switch
FROM firsts f JOIN hits h ON h.practice = f.practice AND h.date = f.switch_date"""

PRACTICE_MONTH_GAPS_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
per AS (SELECT practice, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS present,
               list(date) AS seen FROM registered GROUP BY practice),
full_span AS (SELECT *, date_diff('month', first_date, last_date) + 1 AS expected FROM per)
SELECT practice, first_date, last_date, present, expected, expected - present AS missing,
       list_sort(list_filter(
         [CAST(d AS DATE) FOR d IN generate_series(CAST(first_date AS TIMESTAMP), CAST(last_date AS TIMESTAMP), INTERVAL 1 MONTH)],
         lambda d: NOT list_contains(seen, d))) AS missing_dates
FROM full_span WHERE expected - present > 0"""

PRACTICE_PERCENTILE_RANK_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
ranked AS (SELECT practice, date, measure,
                  rank() OVER (PARTITION BY date ORDER BY measure) AS rank,
                  count(*) OVER (PARTITION BY date) AS n
           FROM registered WHERE measure IS NOT NULL)
SELECT r.practice, r.date, r.measure, k.rank,
       CASE WHEN k.n = 1 THEN 0.0 WHEN k.n IS NOT NULL THEN (k.rank - 1) / (k.n - 1) END AS percent_rank
FROM registered r LEFT JOIN ranked k ON k.practice = r.practice AND k.date = r.date"""

PRACTICE_DECILE_BAND_SQL = f"""WITH {_deciles(_DESOGESTREL_REGISTERED)},
banded AS (
  SELECT r.practice, r.date, r.LCG, r.measure,
         CASE WHEN r.measure IS NOT NULL THEN 1 + (SELECT count(*) FROM deciles d
              WHERE d.date = r.date AND d.measure IS NOT NULL AND d.measure < r.measure) END AS band
  FROM registered r
)
SELECT practice, date, LCG, measure, CAST(band AS INTEGER) AS band,
       CASE WHEN band IS NOT NULL THEN band = 10 END AS in_top_band
FROM banded"""

PRACTICE_GAP_TO_MEDIAN_SQL = f"""WITH {_deciles(_DESOGESTREL_REGISTERED)}
SELECT r.practice, r.date, r.measure, d.measure AS median,
       round_even(CAST(r.measure AS DECIMAL(18,4)) - CAST(d.measure AS DECIMAL(18,4)), 3) AS gap, r.denominator_items
FROM registered r LEFT JOIN deciles d ON d.date = r.date AND d.stat = 'median'"""

# Wilson score interval at z = 1.96, written with the same double constants as the job.
def _interval(registered: str, keys: str = "") -> str:
    return f"""WITH {_deciles(registered, keys=keys + "date")},
lines AS (
  SELECT {keys}date, max(measure) FILTER (WHERE stat = 'percentile10') AS percentile10,
         max(measure) FILTER (WHERE stat = 'percentile90') AS percentile90
  FROM deciles GROUP BY {keys}date
),
parts AS (
  SELECT *, CAST(numerator_items AS DOUBLE) / CAST(denominator_items AS DOUBLE) AS p,
         CAST(denominator_items AS DOUBLE) AS n,
         numerator_items IS NOT NULL AND denominator_items > 0 AND numerator_items >= 0
           AND numerator_items <= denominator_items AS ok
  FROM registered
),
bounds AS (
  SELECT *, (p + 1.9207999999999998 / n) / (1.0 + 3.8415999999999997 / n) AS centre,
         1.96 * sqrt(p * (1.0 - p) / n + 0.9603999999999999 / (n * n)) / (1.0 + 3.8415999999999997 / n) AS half
  FROM parts
),
rows AS (
  SELECT {keys}practice, date, LCG, numerator_items, denominator_items, measure,
         CASE WHEN ok THEN round_even(greatest(centre - half, 0.0) * 100.0, 3) END AS lower,
         CASE WHEN ok THEN round_even(least(centre + half, 1.0) * 100.0, 3) END AS upper
  FROM bounds
)
SELECT r.*, l.percentile10, l.percentile90,
       CASE WHEN r.lower IS NULL THEN NULL
            WHEN r.lower > l.percentile90 THEN 'above_p90'
            WHEN r.upper < l.percentile10 THEN 'below_p10'
            ELSE 'within' END AS reading
FROM rows r LEFT JOIN lines l USING ({keys}date)"""


PRACTICE_MEASURE_INTERVAL_SQL = _interval(_DESOGESTREL_REGISTERED)
STATIN_MEASURE_INTERVAL_SQL = _interval(_STATIN_REGISTERED)

PERSISTENT_HIGH_OUTLIERS_SQL = f"""WITH {_deciles(_DESOGESTREL_REGISTERED)},
high AS (
  SELECT r.practice, r.date, year(r.date) * 12 + month(r.date) AS mi
  FROM registered r JOIN deciles d ON d.date = r.date AND d.stat = 'percentile90'
  WHERE r.measure IS NOT NULL AND d.measure IS NOT NULL AND r.measure > d.measure
),
runs AS (SELECT practice, date, mi - row_number() OVER (PARTITION BY practice ORDER BY mi) AS grp FROM high)
SELECT practice, min(date) AS run_start, max(date) AS run_end, CAST(count(*) AS INTEGER) AS months
FROM runs GROUP BY practice, grp HAVING count(*) >= 3"""

MEASURE_ANOMALY_FLAGS_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
r AS (SELECT practice, date, measure FROM registered WHERE measure IS NOT NULL),
med AS (SELECT date, median(measure) AS median FROM r GROUP BY date),
dev AS (SELECT r.*, med.median FROM r JOIN med USING (date)),
mad AS (SELECT date, median(abs(measure - median)) AS mad FROM dev GROUP BY date),
scored AS (SELECT dev.*, mad.mad,
                  CASE WHEN mad.mad <> 0 THEN (measure - median) / (1.4826 * mad.mad) END AS score
           FROM dev JOIN mad USING (date))
SELECT practice, date, measure, median, mad, score,
       CASE WHEN score > 0 THEN 'high' ELSE 'low' END AS direction
FROM scored WHERE abs(score) > 3.5"""

CROSS_MEASURE_CORRELATION_SQL = f"""WITH d AS (
  WITH {_DESOGESTREL_REGISTERED.strip()} SELECT practice, date, measure FROM registered
), s AS (
  WITH {_STATIN_REGISTERED.strip()} SELECT practice, date, measure FROM registered
), pairs AS (
  SELECT d.practice, d.measure AS x, s.measure AS y FROM d JOIN s USING (practice, date)
  WHERE d.measure IS NOT NULL AND s.measure IS NOT NULL
)
SELECT practice, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY practice HAVING count(*) >= 3"""

_LIBRARY = f"""{_DATED.strip()},
prefixes AS (SELECT DISTINCT measure AS measure_name, role, prefix FROM measure_prefixes),
roles AS (
  SELECT c.bnf_code, p.measure_name,
         bool_or(p.role = 'numerator') AS is_num, bool_or(p.role = 'denominator') AS is_den
  FROM (SELECT DISTINCT bnf_code FROM dated WHERE bnf_code IS NOT NULL AND date IS NOT NULL) c
  JOIN prefixes p ON starts_with(c.bnf_code, p.prefix)
  GROUP BY c.bnf_code, p.measure_name
),
joined AS (SELECT d.*, r.measure_name, r.is_num, r.is_den
           FROM dated d JOIN roles r USING (bnf_code) WHERE d.date IS NOT NULL),
library AS (
  SELECT measure_name, practice, date,
    CASE WHEN count(*) FILTER (WHERE is_num AND total_items IS NULL) = 0
         THEN coalesce(sum(total_items) FILTER (WHERE is_num), 0) END AS numerator_items,
    CASE WHEN count(*) FILTER (WHERE is_den AND total_items IS NULL) = 0
         THEN coalesce(sum(total_items) FILTER (WHERE is_den), 0) END AS denominator_items,
    CASE WHEN count(*) FILTER (WHERE is_num AND actual_cost IS NULL) = 0
         THEN coalesce(sum(actual_cost) FILTER (WHERE is_num), 0) END AS numerator_spend,
    CASE WHEN count(*) FILTER (WHERE is_den AND actual_cost IS NULL) = 0
         THEN coalesce(sum(actual_cost) FILTER (WHERE is_den), 0) END AS denominator_spend
  FROM joined GROUP BY measure_name, practice, date
),
library_measure AS (
  SELECT *, {share_sql('numerator_items', 'denominator_items')} AS measure FROM library
)"""

MEASURE_LIBRARY_PRACTICE_MEASURE_SQL = "WITH " + _LIBRARY + "\nSELECT * FROM library_measure"

MEASURE_LIBRARY_REGION_MEASURE_SQL = f"""WITH {_LIBRARY},
regional AS (
  SELECT m.measure_name, p.LCG, m.date,
         {_strict('m.numerator_items').replace(' AS m.numerator_items', ' AS numerator_items')},
         {_strict('m.denominator_items').replace(' AS m.denominator_items', ' AS denominator_items')},
         {_strict('m.numerator_spend').replace(' AS m.numerator_spend', ' AS numerator_spend')},
         {_strict('m.denominator_spend').replace(' AS m.denominator_spend', ' AS denominator_spend')}
  FROM library_measure m JOIN practices p ON m.practice = p.PracNo
  GROUP BY m.measure_name, p.LCG, m.date
)
SELECT *, {share_sql('numerator_items', 'denominator_items')} AS measure_value,
          {share_sql('numerator_spend', 'denominator_spend', 2)} AS measure_spend
FROM regional"""

_STATS = ("percentile10", "percentile20", "percentile30", "percentile40", "median",
          "percentile60", "percentile70", "percentile80", "percentile90")

MEASURE_LIBRARY_DECILES_SQL = f"""WITH {_LIBRARY},
reg AS (SELECT * FROM library_measure WHERE practice IN (SELECT PracNo FROM practices)),
qs AS (SELECT measure_name, date,
              quantile_cont(measure, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
       FROM reg GROUP BY measure_name, date)
""" + "\nUNION ALL\n".join(
    f"SELECT measure_name, date, '{s}' AS stat, q[{i + 1}] AS value FROM qs"
    for i, s in enumerate(_STATS))


MEASURE_LIBRARY_PANELS_SQL = f"""WITH {_deciles(_LIBRARY + """,
registered AS (SELECT l.*, p.LCG FROM library_measure l JOIN practices p ON l.practice = p.PracNo)""",
                                  keys="measure_name, date")},
members AS (SELECT DISTINCT measure_name, LCG, practice FROM registered)
SELECT measure_name, LCG, practice, date, 'measure' AS stat, 'Measure' AS series, measure AS value
FROM registered
UNION ALL
SELECT m.measure_name, m.LCG, m.practice, d.date, d.stat, 'Quantiles' AS series, d.measure AS value
FROM members m JOIN deciles d USING (measure_name)"""

MEASURE_LIBRARY_PERCENTILE_RANK_SQL = f"""WITH {_LIBRARY},
registered AS (SELECT l.*, p.LCG FROM library_measure l JOIN practices p ON l.practice = p.PracNo),
ranked AS (SELECT measure_name, practice, date,
                  rank() OVER (PARTITION BY measure_name, date ORDER BY measure) AS rank,
                  count(*) OVER (PARTITION BY measure_name, date) AS n
           FROM registered WHERE measure IS NOT NULL)
SELECT r.measure_name, r.practice, r.date, r.measure, k.rank,
       CASE WHEN k.n = 1 THEN 0.0 WHEN k.n IS NOT NULL THEN (k.rank - 1) / (k.n - 1) END AS percent_rank
FROM registered r LEFT JOIN ranked k
  ON k.measure_name = r.measure_name AND k.practice = r.practice AND k.date = r.date"""

MEASURE_LIBRARY_INTERVAL_SQL = _interval(_LIBRARY + """,
registered AS (SELECT l.*, p.LCG FROM library_measure l JOIN practices p ON l.practice = p.PracNo)""",
                                         keys="measure_name, ")

# Rows of each practice-month's latest release.
_LATEST = """latest AS (
  SELECT * FROM prescribing
  QUALIFY published_at = max(published_at) OVER (PARTITION BY practice, year, month)
)"""

REGION_PATIENT_RATES_SQL = f"""WITH {_LATEST},
listed AS (
  SELECT l.practice, l.year, l.month, p.LCG, make_date(l.year, l.month, 1) AS date, l.patients
  FROM list_sizes l JOIN practices p ON l.practice = p.PracNo
  WHERE l.patients > 0 AND l.month BETWEEN 1 AND 12
),
region AS (SELECT LCG, date, sum(patients) AS patients FROM listed GROUP BY ALL),
sums AS (
  SELECT m.LCG, m.date, f.bnf_chapter, f.bnf_section,
         coalesce(sum(f.total_items), 0) AS items, coalesce(sum(f.actual_cost), 0) AS spend
  FROM latest f JOIN (SELECT DISTINCT practice, year, month, LCG, date FROM listed) m
    USING (practice, year, month)
  GROUP BY ALL
)
SELECT s.LCG, s.date, s.bnf_chapter, s.bnf_section, r.patients, s.items, s.spend,
       1000.0::DOUBLE * s.items / r.patients AS items_per_1000,
       1000.0::DOUBLE * s.spend::DOUBLE / r.patients AS spend_per_1000
FROM sums s JOIN region r ON s.LCG IS NOT DISTINCT FROM r.LCG AND s.date = r.date"""

SPEND_CHANGE_DRIVERS_SQL = f"""WITH {_LATEST},
codes AS (
  SELECT bnf_code, year, sum(actual_cost) AS c, sum(total_quantity) AS q
  FROM latest
  WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL AND bnf_code IS NOT NULL
    AND total_quantity IS NOT NULL AND actual_cost IS NOT NULL
  GROUP BY ALL
),
years AS (SELECT DISTINCT year FROM codes WHERE year - 1 IN (SELECT year FROM codes)),
pairs AS (
  SELECT coalesce(a.bnf_code, b.bnf_code) AS bnf_code, coalesce(a.year, b.year + 1) AS year,
         coalesce(a.c, 0) AS c1, coalesce(a.q, 0) AS q1, coalesce(b.c, 0) AS c0, coalesce(b.q, 0) AS q0
  FROM codes a FULL JOIN codes b ON a.bnf_code = b.bnf_code AND a.year = b.year + 1
)
SELECT left(bnf_code, 4) AS section, year, sum(c0) AS previous_spend, sum(c1) AS spend,
       coalesce(sum(c1::DOUBLE - q1::DOUBLE * c0::DOUBLE / q0::DOUBLE) FILTER (q0 > 0 AND q1 > 0), 0) AS price_effect,
       coalesce(sum((q1 - q0)::DOUBLE * c0::DOUBLE / q0::DOUBLE) FILTER (q0 > 0 AND q1 > 0), 0) AS volume_effect,
       coalesce(sum(c1 - c0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS other_effect
FROM pairs WHERE year IN (SELECT year FROM years) GROUP BY ALL"""

MEASURE_LIBRARY_PREFIX_CHECK_SQL = """WITH codes AS (
  SELECT DISTINCT bnf_code FROM prescribing WHERE bnf_code IS NOT NULL
),
listed AS (
  SELECT measure AS measure_name, role, prefix, count(*) AS times_listed FROM measure_prefixes GROUP BY ALL
)
SELECT l.measure_name, l.role, l.prefix, l.times_listed,
       (SELECT count(*) FROM codes c WHERE starts_with(c.bnf_code, l.prefix)) AS matched_codes,
       EXISTS (SELECT 1 FROM listed o WHERE o.measure_name = l.measure_name AND o.role = l.role
               AND o.prefix <> l.prefix AND starts_with(l.prefix, o.prefix)) AS redundant,
       CASE WHEN l.role = 'numerator' THEN (
         SELECT count(*) FROM codes c
         WHERE starts_with(c.bnf_code, l.prefix) AND (l.measure_name, c.bnf_code) NOT IN (
           SELECT (d.measure_name, x.bnf_code) FROM codes x JOIN listed d ON starts_with(x.bnf_code, d.prefix)
           WHERE d.role = 'denominator')) END AS outside_denominator
FROM listed l"""

MEASURE_LIBRARY_POTENTIAL_SAVINGS_SQL = """WITH facts AS (
  SELECT practice, make_date(year, month, 1) AS date, bnf_code,
         sum(total_quantity * 1000)::HUGEINT AS q, sum(actual_cost) AS c,
         substr(bnf_code, 1, 9) AS chemical, substr(bnf_code, 14, 2) AS strength
  FROM prescribing
  WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL AND bnf_code IS NOT NULL
    AND total_quantity IS NOT NULL AND actual_cost IS NOT NULL
  GROUP BY ALL
),
prices AS (
  SELECT date, chemical, strength, sum(c * 100)::HUGEINT AS g_cost, sum(q)::HUGEINT AS g_q
  FROM facts WHERE substr(bnf_code, 10, 2) = 'AA' GROUP BY ALL HAVING sum(q) <> 0
),
brands AS (
  SELECT DISTINCT p.measure AS measure_name, f.bnf_code
  FROM (SELECT DISTINCT bnf_code FROM facts) f JOIN measure_prefixes p ON starts_with(f.bnf_code, p.prefix)
  WHERE p.role = 'numerator' AND substr(p.prefix, 10, 1) = 'B'
),
sums AS (
  SELECT b.measure_name, f.practice, f.date, sum(f.c) AS brand_cost,
         coalesce(sum(f.c) FILTER (p.g_q IS NULL), 0) AS unpriced_cost,
         sum((f.q * p.g_cost)::DOUBLE / (p.g_q * 100)::DOUBLE) AS generic_cost
  FROM facts f JOIN brands b USING (bnf_code) LEFT JOIN prices p USING (date, chemical, strength)
  GROUP BY ALL
)
SELECT *, (brand_cost - unpriced_cost)::DOUBLE - generic_cost AS saving FROM sums"""
