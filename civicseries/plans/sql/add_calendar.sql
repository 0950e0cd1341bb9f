-- Calendar parts of each distinct valid action date.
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
SELECT DISTINCT action_date, CAST(year(action_date) AS INT) AS year, CAST(month(action_date) AS INT) AS month,
       CAST(quarter(action_date) AS INT) AS quarter,
       CAST(year(action_date) + CASE WHEN month(action_date) >= 7 THEN 1 ELSE 0 END AS INT) AS fiscal_july,
       CAST(year(action_date) + CASE WHEN month(action_date) >= 10 THEN 1 ELSE 0 END AS INT) AS fiscal_october
FROM typed WHERE action_date IS NOT NULL
