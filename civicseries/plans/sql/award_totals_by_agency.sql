-- Obligations per agency slug and July-June fiscal year over distinct valid dated rows.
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
)
SELECT regexp_replace(regexp_replace(lower(awarding_agency_name), '^\s+|\s+$', '', 'g'), '\s+', '_', 'g') AS agency,
       CAST(year(action_date) + CASE WHEN month(action_date) >= 7 THEN 1 ELSE 0 END AS VARCHAR) AS time_period,
       CAST(COALESCE(SUM(federal_action_obligation), 0) AS DOUBLE) AS federal_action_obligation
FROM typed WHERE action_date IS NOT NULL
GROUP BY ALL
