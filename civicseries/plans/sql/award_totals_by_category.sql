-- Obligations in July-June fiscal year 2024 by sentence-cased awarding sub-agency.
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
  SELECT regexp_replace(regexp_replace(awarding_sub_agency_name, '^\s+|\s+$', '', 'g'), '_', ' ', 'g') AS c,
         federal_action_obligation AS amt
  FROM typed
  WHERE action_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30' AND awarding_sub_agency_name IS NOT NULL
)
SELECT upper(substr(c, 1, 1)) || lower(substr(c, 2)) AS category,
       CAST(COALESCE(SUM(amt), 0) AS DOUBLE) AS federal_action_obligation
FROM cats GROUP BY 1
