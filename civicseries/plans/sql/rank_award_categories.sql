-- Awarding sub-agency categories of each July-June fiscal year ranked by obligations.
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
cats AS (
  SELECT CAST(year(action_date) + CASE WHEN month(action_date) >= 7 THEN 1 ELSE 0 END AS INT) AS fiscal_year,
         regexp_replace(regexp_replace(awarding_sub_agency_name, '^\s+|\s+$', '', 'g'), '_', ' ', 'g') AS c,
         federal_action_obligation AS amt
  FROM typed WHERE action_date IS NOT NULL AND awarding_sub_agency_name IS NOT NULL
), totals AS (
  SELECT fiscal_year, upper(substr(c, 1, 1)) || lower(substr(c, 2)) AS category,
         CAST(COALESCE(SUM(amt), 0) AS DOUBLE) AS federal_action_obligation
  FROM cats GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY fiscal_year
                                  ORDER BY federal_action_obligation DESC, category COLLATE "C" ASC) AS INT) AS rank
FROM totals
