"""Reference SQL (DuckDB dialect) for the measure jobs, used by the tests.

Each constant states what one job of measure_jobs returns, written
directly from the definitions over views named after the input tables
(prescribing, practices). Shared pieces are composed as common table
expressions.
"""


def exact_round(num: str, den: str, num_scale: int, den_scale: int, places: int,
                factor: int = 1) -> str:
    """SQL for factor × num / den rounded half-to-even to `places`, computed exactly.

    DuckDB divides decimals in binary floating point, so exact ties such as
    2549.26 / 560 = 4.55225 may round the wrong way; here both operands become
    whole numbers and the quotient is rounded with integer arithmetic. Null
    when den is 0 or null.
    """
    scale = max(num_scale, den_scale)
    a = f"(CAST(({num}) * {10 ** scale} AS HUGEINT) * {factor} * {10 ** places})"
    b = f"CAST(({den}) * {10 ** scale} AS HUGEINT)"
    q = f"(abs({a}) // abs({b}))"
    r = f"(abs({a}) % abs({b}))"
    up = f"(CASE WHEN 2 * {r} > abs({b}) OR (2 * {r} = abs({b}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    sign = f"(sign({a}) * sign({b}))"
    return (f"(CASE WHEN ({den}) <> 0 THEN CAST({sign} * ({q} + {up}) AS DOUBLE) / {10 ** places} END)")


def share_sql(num: str, den: str, scale: int = 0) -> str:
    """100 × num / den rounded half-to-even to 3 places, exactly."""
    return exact_round(num, den, scale, scale, 3, factor=100)


# Facts with their month date; rows without a valid month get a null date.
_DATED = """
dated AS (
  SELECT p.*, CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12
                   THEN make_date(year, month, 1) END AS date
  FROM prescribing p
)"""

_EXTRACT_COLUMNS = """practice, year, month, date, bnf_code, bnf_name, vmp_nm, amp_nm,
       bnf_chapter, bnf_section, bnf_paragraph, bnf_subparagraph,
       total_items, total_quantity, actual_cost"""

_DESOGESTREL_EXTRACT = f"""
{_DATED.strip()},
extract AS (
  SELECT {_EXTRACT_COLUMNS} FROM dated
  WHERE bnf_chapter = 7 AND bnf_section = 3 AND bnf_paragraph = 2 AND bnf_subparagraph = 1
    AND date > DATE '2013-05-01'
)"""

_STATIN_CODED = ("'0212000AA', '0212000ACBB', '0212000B0BB', '0212000M0BB', '0212000ACAAA', "
                 "'0212000B0AAAALAL', '0212000B0AAAMAM', '0212000B0AAAANAN', '0212000B0AAADAD', "
                 "'0212000M0AAADAD', '0212000M0BC', '0212000X0BB', '0212000Y0AAAKAK', "
                 "'0212000Y0AAALAL', '0212000Y0BB'")
_STATIN_DOCUMENTED = ("'0212000AA', '0212000ACBB', '0212000B0BB', '0212000M0BB', '0212000ACAAA', "
                      "'0212000B0AAALAL', '0212000B0AAAMAM', '0212000B0AAANAN', '0212000B0AAAPAP', "
                      "'0212000M0AAADAD', '0212000M0BC', '0212000X0BB', '0212000Y0AAAKAK', "
                      "'0212000Y0AAALAL', '0212000Y0BB'")

_STATIN_EXTRACT = f"""
{_DATED.strip()},
extract AS (
  SELECT practice, year, month, date, bnf_code, bnf_name, vmp_nm,
         CASE WHEN amp_nm = 'NULL' THEN NULL ELSE amp_nm END AS amp_nm,
         bnf_chapter, bnf_section, bnf_paragraph, bnf_subparagraph,
         total_items, total_quantity, actual_cost
  FROM dated
  WHERE bnf_chapter = 2 AND bnf_section = 12 AND contains(vmp_nm, 'statin')
    AND date > DATE '2013-05-01'
)"""


def _practice_measure(num: str, den: str) -> str:
    return f"""
flagged AS (
  SELECT *, coalesce({num}, false) AS is_num, coalesce({den}, false) AS is_den FROM extract
),
pm AS (
  SELECT practice, date,
    CASE WHEN count(*) FILTER (WHERE is_num AND total_items IS NULL) = 0
         THEN coalesce(sum(total_items) FILTER (WHERE is_num), 0) END AS numerator_items,
    CASE WHEN count(*) FILTER (WHERE is_den AND total_items IS NULL) = 0
         THEN coalesce(sum(total_items) FILTER (WHERE is_den), 0) END AS denominator_items,
    CASE WHEN count(*) FILTER (WHERE is_num AND actual_cost IS NULL) = 0
         THEN coalesce(sum(actual_cost) FILTER (WHERE is_num), 0) END AS numerator_spend,
    CASE WHEN count(*) FILTER (WHERE is_den AND actual_cost IS NULL) = 0
         THEN coalesce(sum(actual_cost) FILTER (WHERE is_den), 0) END AS denominator_spend
  FROM flagged GROUP BY practice, date
),
measure AS (
  SELECT *, {share_sql('numerator_items', 'denominator_items')} AS measure
  FROM pm
)"""


_ANY_DOCUMENTED = f"len(list_filter([{_STATIN_DOCUMENTED}], lambda x: starts_with(bnf_code, x))) > 0"

_DESOGESTREL_MEASURE = (_DESOGESTREL_EXTRACT + "," + _practice_measure(
    "starts_with(bnf_code, '0703021Q0BB')", "starts_with(bnf_code, '0703021Q0')"))
_STATIN_MEASURE = (_STATIN_EXTRACT + "," + _practice_measure(
    f"bnf_code IS NOT NULL AND len(list_filter([{_STATIN_CODED}], lambda x: starts_with(bnf_code, x))) > 0",
    "true"))
_STATIN_DOCUMENTED_MEASURE = (_STATIN_EXTRACT + "," + _practice_measure(
    f"bnf_code IS NOT NULL AND {_ANY_DOCUMENTED}", "true"))
_STATIN_SECTION_MEASURE = (_STATIN_EXTRACT + "," + _practice_measure(
    f"bnf_code IS NOT NULL AND len(list_filter([{_STATIN_CODED}], lambda x: starts_with(bnf_code, x))) > 0",
    "starts_with(bnf_code, '0212')"))

_REGISTERED = """
registered AS (
  SELECT m.practice, m.date, m.numerator_items, m.denominator_items, m.numerator_spend,
         m.denominator_spend, m.measure, r.PracticeName, r.Address1, r.LCG
  FROM measure m JOIN practices r ON m.practice = r.PracNo
)"""

_DESOGESTREL_REGISTERED = _DESOGESTREL_MEASURE + "," + _REGISTERED
_STATIN_REGISTERED = _STATIN_MEASURE + "," + _REGISTERED

_MEASURE_SELECT = """
SELECT practice, date, numerator_items, denominator_items, numerator_spend, denominator_spend, measure
FROM measure"""

DESOGESTREL_EXTRACT_SQL = "WITH " + _DESOGESTREL_EXTRACT.strip() + "\nSELECT * FROM extract"
STATIN_EXTRACT_SQL = "WITH " + _STATIN_EXTRACT.strip() + "\nSELECT * FROM extract"

DESOGESTREL_PRACTICE_MEASURE_SQL = "WITH " + _DESOGESTREL_MEASURE.strip() + _MEASURE_SELECT
STATIN_PRACTICE_MEASURE_SQL = "WITH " + _STATIN_MEASURE.strip() + _MEASURE_SELECT
STATIN_PRACTICE_MEASURE_DOCUMENTED_SQL = "WITH " + _STATIN_DOCUMENTED_MEASURE.strip() + _MEASURE_SELECT
STATIN_SECTION_SHARE_SQL = "WITH " + _STATIN_SECTION_MEASURE.strip() + _MEASURE_SELECT

DESOGESTREL_REGISTERED_MEASURE_SQL = "WITH " + _DESOGESTREL_REGISTERED.strip() + "\nSELECT * FROM registered"
STATIN_REGISTERED_MEASURE_SQL = "WITH " + _STATIN_REGISTERED.strip() + "\nSELECT * FROM registered"


def _trend(registered: str, metric: str) -> str:
    return f"""WITH {registered.strip()},
monthly AS (
  SELECT date,
    CASE WHEN count(*) FILTER (WHERE numerator_{metric} IS NULL) = 0 THEN sum(numerator_{metric}) END AS n,
    CASE WHEN count(*) FILTER (WHERE denominator_{metric} IS NULL) = 0 THEN sum(denominator_{metric}) END AS d
  FROM registered WHERE date >= DATE '2013-07-01' GROUP BY date
)
SELECT date, 'numerator_{metric}' AS stat, n AS {metric} FROM monthly
UNION ALL
SELECT date, 'denominator_{metric}' AS stat, d AS {metric} FROM monthly"""


DESOGESTREL_SPEND_TREND_SQL = _trend(_DESOGESTREL_REGISTERED, "spend")
STATIN_SPEND_TREND_SQL = _trend(_STATIN_REGISTERED, "spend")
DESOGESTREL_ITEMS_TREND_SQL = _trend(_DESOGESTREL_REGISTERED, "items")
STATIN_ITEMS_TREND_SQL = _trend(_STATIN_REGISTERED, "items")

SPEND_TREND_WIDE_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
monthly AS (
  SELECT date,
    CASE WHEN count(*) FILTER (WHERE numerator_spend IS NULL) = 0 THEN sum(numerator_spend) END AS numerator_spend,
    CASE WHEN count(*) FILTER (WHERE denominator_spend IS NULL) = 0 THEN sum(denominator_spend) END AS denominator_spend
  FROM registered WHERE date >= DATE '2013-07-01' GROUP BY date
)
SELECT date, numerator_spend, denominator_spend,
       {share_sql('numerator_spend', 'denominator_spend', 2)} AS spend_share
FROM monthly"""


def _strict(c: str) -> str:
    return f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN sum({c}) END AS {c}"


def _region(registered: str) -> str:
    return f"""WITH {registered.strip()},
regional AS (
  SELECT date, LCG, {_strict('numerator_items')}, {_strict('denominator_items')},
         {_strict('numerator_spend')}, {_strict('denominator_spend')}
  FROM registered WHERE date >= DATE '2013-07-01' GROUP BY date, LCG
)
SELECT *, {share_sql('numerator_items', 'denominator_items')} AS measure,
          {share_sql('numerator_spend', 'denominator_spend', 2)} AS measure_spend
FROM regional ORDER BY date"""


DESOGESTREL_REGION_MEASURE_SQL = _region(_DESOGESTREL_REGISTERED)
STATIN_REGION_MEASURE_SQL = _region(_STATIN_REGISTERED)

_STATS = ("percentile10", "percentile20", "percentile30", "percentile40", "median",
          "percentile60", "percentile70", "percentile80", "percentile90")


def _deciles(registered: str, keys: str = "date", value: str = "measure") -> str:
    picks = "\nUNION ALL\n".join(
        f"SELECT {keys}, '{s}' AS stat, q[{i + 1}] AS {value} FROM qs" for i, s in enumerate(_STATS))
    return f"""{registered.strip()},
qs AS (
  SELECT {keys}, quantile_cont(measure, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
  FROM registered GROUP BY {keys}
),
deciles AS (
{picks}
)"""


DESOGESTREL_DECILES_SQL = "WITH " + _deciles(_DESOGESTREL_REGISTERED) + "\nSELECT * FROM deciles"
STATIN_DECILES_SQL = "WITH " + _deciles(_STATIN_REGISTERED) + "\nSELECT * FROM deciles"
DESOGESTREL_REGION_DECILES_SQL = ("WITH " + _deciles(_DESOGESTREL_REGISTERED, "LCG, date")
                                  + "\nSELECT LCG, date, stat, measure FROM deciles")
STATIN_REGION_DECILES_SQL = ("WITH " + _deciles(_STATIN_REGISTERED, "LCG, date")
                             + "\nSELECT LCG, date, stat, measure FROM deciles")


def _panel(registered: str, region: str | None, keep_region: bool = False) -> str:
    where = f"WHERE LCG = '{region}'" if region is not None else ""
    lcg = "LCG, " if keep_region else ""
    return f"""WITH {_deciles(registered)},
members AS (SELECT DISTINCT {lcg}practice FROM registered {where})
SELECT {lcg}practice, date, 'measure' AS stat, 'Measure' AS series, measure AS value
FROM registered {where}
UNION ALL
SELECT {lcg}m.practice, d.date, d.stat, 'Quantiles' AS series, d.measure AS value
FROM members m CROSS JOIN deciles d"""


DESOGESTREL_PANEL_BELFAST_SQL = _panel(_DESOGESTREL_REGISTERED, "Belfast")
DESOGESTREL_PANEL_SOUTHERN_SQL = _panel(_DESOGESTREL_REGISTERED, "Southern")
DESOGESTREL_PANEL_SOUTH_EASTERN_SQL = _panel(_DESOGESTREL_REGISTERED, "South Eastern")
DESOGESTREL_PANEL_NORTHERN_SQL = _panel(_DESOGESTREL_REGISTERED, "Northern")
DESOGESTREL_PANEL_WESTERN_SQL = _panel(_DESOGESTREL_REGISTERED, "Western")
STATIN_PANEL_BELFAST_SQL = _panel(_STATIN_REGISTERED, "Belfast")
STATIN_PANEL_SOUTHERN_SQL = _panel(_STATIN_REGISTERED, "Southern")
STATIN_PANEL_SOUTH_EASTERN_SQL = _panel(_STATIN_REGISTERED, "South Eastern")
STATIN_PANEL_NORTHERN_SQL = _panel(_STATIN_REGISTERED, "Northern")
STATIN_PANEL_WESTERN_SQL = _panel(_STATIN_REGISTERED, "Western")
DESOGESTREL_PANELS_ALL_REGIONS_SQL = _panel(_DESOGESTREL_REGISTERED, None, keep_region=True)
STATIN_PANELS_ALL_REGIONS_SQL = _panel(_STATIN_REGISTERED, None, keep_region=True)

NATIONAL_MONTH_MEASURE_SQL = f"""WITH d AS (
  WITH {_DESOGESTREL_REGISTERED.strip()}
  SELECT 'desogestrel' AS measure_name, * FROM registered
), s AS (
  WITH {_STATIN_REGISTERED.strip()}
  SELECT 'statin' AS measure_name, * FROM registered
), both_measures AS (SELECT * FROM d UNION ALL SELECT * FROM s),
national AS (
  SELECT measure_name, date, count(*) AS practices,
         {_strict('numerator_items')}, {_strict('denominator_items')}
  FROM both_measures GROUP BY measure_name, date
)
SELECT *, {share_sql('numerator_items', 'denominator_items')} AS measure
FROM national"""

_UNIT_COST = f"""{_STATIN_EXTRACT.strip()},
unit AS (
  SELECT bnf_code, bnf_name,
         CASE WHEN count(*) FILTER (WHERE actual_cost IS NULL) = 0 THEN sum(actual_cost) END AS c,
         CASE WHEN count(*) FILTER (WHERE total_quantity IS NULL) = 0 THEN sum(total_quantity) END AS q
  FROM extract WHERE date >= DATE '2016-01-01' GROUP BY bnf_code, bnf_name
),
unit_cost AS (
  SELECT bnf_code, bnf_name, CAST(c AS DOUBLE) AS total_cost, CAST(q AS DOUBLE) AS total_quantity,
         {exact_round('c', 'q', 2, 3, 2)} AS cost_per_dosage
  FROM unit
)"""

STATIN_UNIT_COST_SQL = ("WITH " + _UNIT_COST
                        + "\nSELECT * FROM unit_cost ORDER BY bnf_code ASC NULLS LAST, bnf_name")
STATIN_COST_CLASS_SQL = ("WITH " + _UNIT_COST + f"""
SELECT *, coalesce(len(list_filter([{_STATIN_CODED}], lambda x: starts_with(bnf_code, x))) > 0, false)
          AS is_high_cost FROM unit_cost""")
STATIN_COST_CLASS_DOCUMENTED_SQL = ("WITH " + _UNIT_COST + f"""
SELECT *, coalesce(len(list_filter([{_STATIN_DOCUMENTED}], lambda x: starts_with(bnf_code, x))) > 0, false)
          AS is_high_cost FROM unit_cost""")

STATIN_MONTHLY_UNIT_COST_SQL = f"""WITH {_STATIN_EXTRACT.strip()},
unit AS (
  SELECT bnf_code, bnf_name, date,
         CASE WHEN count(*) FILTER (WHERE actual_cost IS NULL) = 0 THEN sum(actual_cost) END AS c,
         CASE WHEN count(*) FILTER (WHERE total_quantity IS NULL) = 0 THEN sum(total_quantity) END AS q
  FROM extract GROUP BY bnf_code, bnf_name, date
)
SELECT bnf_code, bnf_name, date, CAST(c AS DOUBLE) AS total_cost, CAST(q AS DOUBLE) AS total_quantity,
       {exact_round('c', 'q', 2, 3, 4)} AS cost_per_unit
FROM unit"""

STATIN_COST_PER_ITEM_SQL = f"""WITH {_STATIN_EXTRACT.strip()},
per AS (
  SELECT practice, date,
         CASE WHEN count(*) FILTER (WHERE total_items IS NULL) = 0 THEN sum(total_items) END AS items,
         CASE WHEN count(*) FILTER (WHERE actual_cost IS NULL) = 0 THEN sum(actual_cost) END AS cost
  FROM extract GROUP BY practice, date
)
SELECT practice, date, items, cost,
       {exact_round('cost', 'items', 2, 0, 2)} AS cost_per_item
FROM per"""

REGION_ROLLING_3M_SQL = f"""{_region(_DESOGESTREL_REGISTERED).replace(' ORDER BY date', '')}"""
REGION_ROLLING_3M_SQL = f"""WITH region AS (
{REGION_ROLLING_3M_SQL}
),
framed AS (
  SELECT a.LCG, a.date, count(*) AS months_used,
         CASE WHEN count(*) FILTER (WHERE b.numerator_items IS NULL) = 0 THEN sum(b.numerator_items) END AS numerator_items,
         CASE WHEN count(*) FILTER (WHERE b.denominator_items IS NULL) = 0 THEN sum(b.denominator_items) END AS denominator_items
  FROM region a JOIN region b
    ON a.LCG IS NOT DISTINCT FROM b.LCG AND b.date > a.date - INTERVAL 3 MONTH AND b.date <= a.date
  GROUP BY a.LCG, a.date
)
SELECT LCG, date, CAST(months_used AS INTEGER) AS months_used, numerator_items, denominator_items,
       {share_sql('numerator_items', 'denominator_items')} AS measure_3m
FROM framed"""

PRACTICE_ANNUAL_MEASURE_SQL = f"""WITH {_DESOGESTREL_REGISTERED.strip()},
annual AS (
  SELECT practice, CAST(year(date) AS INTEGER) AS year, count(*) AS months,
         {_strict('numerator_items')}, {_strict('denominator_items')},
         {_strict('numerator_spend')}, {_strict('denominator_spend')}
  FROM registered GROUP BY practice, year(date)
)
SELECT *, {share_sql('numerator_items', 'denominator_items')} AS measure
FROM annual"""

CHAPTER_SPEND_BY_MONTH_SQL = f"""WITH {_DATED.strip()},
per AS (
  SELECT bnf_chapter, date, sum(total_items) AS total_items, sum(actual_cost) AS actual_cost
  FROM dated WHERE date IS NOT NULL GROUP BY bnf_chapter, date
),
tot AS (SELECT date, sum(actual_cost) AS month_cost FROM per GROUP BY date)
SELECT per.bnf_chapter, per.date, per.total_items, per.actual_cost,
       {share_sql('per.actual_cost', 'tot.month_cost', 2)} AS cost_share
FROM per JOIN tot USING (date)"""

SPEND_ROLLUP_REGION_CHAPTER_SQL = """
SELECT r.LCG AS LCG, p.bnf_chapter AS bnf_chapter, p.year AS year,
       CAST(CASE grouping(r.LCG, p.bnf_chapter, p.year) WHEN 0 THEN 0 WHEN 1 THEN 1
            WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       sum(p.actual_cost) AS actual_cost
FROM prescribing p JOIN practices r ON p.practice = r.PracNo
WHERE p.year IS NOT NULL
GROUP BY ROLLUP (r.LCG, p.bnf_chapter, p.year)"""

CODE_LIST_MATCHES_SQL = f"""WITH codes AS (
  SELECT DISTINCT bnf_code FROM prescribing
  WHERE bnf_chapter = 2 AND bnf_section = 12 AND bnf_code IS NOT NULL
),
lists AS (
  SELECT 'coded' AS list, unnest([{_STATIN_CODED}]) AS prefix
  UNION ALL
  SELECT 'documented' AS list, unnest([{_STATIN_DOCUMENTED}]) AS prefix
)
SELECT l.list, l.prefix, CAST(length(l.prefix) AS INTEGER) AS prefix_length,
       count(c.bnf_code) AS matched_codes
FROM lists l LEFT JOIN codes c ON starts_with(c.bnf_code, l.prefix)
GROUP BY l.list, l.prefix"""

COST_CLASS_PRICE_CONSISTENCY_SQL = f"""WITH {_UNIT_COST},
labelled AS (
  SELECT 'coded' AS list, cost_per_dosage,
         coalesce(len(list_filter([{_STATIN_CODED}], lambda x: starts_with(bnf_code, x))) > 0, false) AS is_high_cost
  FROM unit_cost
  UNION ALL
  SELECT 'documented' AS list, cost_per_dosage,
         coalesce(len(list_filter([{_STATIN_DOCUMENTED}], lambda x: starts_with(bnf_code, x))) > 0, false) AS is_high_cost
  FROM unit_cost
),
per AS (
  SELECT list, is_high_cost, count(*) AS presentations, min(cost_per_dosage) AS min_cost,
         max(cost_per_dosage) AS max_cost
  FROM labelled WHERE cost_per_dosage IS NOT NULL GROUP BY list, is_high_cost
),
verdict AS (
  SELECT list, max(min_cost) FILTER (WHERE is_high_cost) AS hi,
               max(max_cost) FILTER (WHERE NOT is_high_cost) AS lo
  FROM per GROUP BY list
)
SELECT per.*, CASE WHEN hi IS NULL OR lo IS NULL THEN NULL ELSE hi > lo END AS clean
FROM per JOIN verdict USING (list)"""
