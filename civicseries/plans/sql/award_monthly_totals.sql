-- Monthly obligations per agency, all twelve months of every year the agency has rows.
WITH valid AS (
  SELECT DISTINCT * FROM award_actions
  WHERE (action_date IS NULL
         OR (regexp_full_match(action_date, '\d{4}-\d{2}-\d{2}')
             AND try_strptime(action_date, '%Y-%m-%d') IS NOT NULL))
    AND (federal_action_obligation IS NULL OR federal_action_obligation = ''
         OR regexp_full_match(federal_action_obligation, '-?\d+(\.\d{1,2})?'))
), typed AS (
  SELECT * REPLACE (CAST(action_date AS DATE) AS action_date,
                    CAST(NULLIF(federal_action_obligation, '') AS DECIMAL(20,2)) AS federal_action_obligation)
  FROM valid
),
dated AS (
  SELECT regexp_replace(regexp_replace(lower(awarding_agency_name), '^\s+|\s+$', '', 'g'), '\s+', '_', 'g') AS agency, CAST(year(action_date) AS INT) AS y, CAST(month(action_date) AS INT) AS m,
         federal_action_obligation AS amt
  FROM typed WHERE action_date IS NOT NULL
), years AS (SELECT DISTINCT agency, y FROM dated),
grid AS (SELECT agency, y, m FROM years, range(1, 13) r(m))
SELECT g.agency,
       strftime(make_date(g.y, g.m, 1), '%Y%b') AS time_period,
       strftime(make_date(g.y, g.m, 1), '%Y-%m') AS parsed_period,
       CAST(COALESCE((SELECT SUM(amt) FROM dated d
                      WHERE d.agency IS NOT DISTINCT FROM g.agency AND d.y = g.y AND d.m = g.m), 0) AS DOUBLE)
         AS federal_action_obligation
FROM grid g
