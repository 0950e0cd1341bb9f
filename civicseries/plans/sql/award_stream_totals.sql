-- Obligations, actions and late actions per agency and month over distinct valid dated rows.
WITH valid AS (
  SELECT DISTINCT * FROM award_actions
  WHERE regexp_full_match(action_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(action_date, '%Y-%m-%d') IS NOT NULL
    AND (federal_action_obligation IS NULL OR federal_action_obligation = ''
         OR regexp_full_match(federal_action_obligation, '-?\d+(\.\d{1,2})?'))
), typed AS (
  SELECT *, CAST(action_date AS DATE) AS day FROM valid
)
SELECT regexp_replace(regexp_replace(lower(awarding_agency_name), '^\s+|\s+$', '', 'g'), '\s+', '_', 'g') AS agency,
       CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(coalesce(sum(CAST(NULLIF(federal_action_obligation, '') AS DECIMAL(20,2))), 0) AS DOUBLE) AS federal_action_obligation,
       count(*) AS actions,
       count(*) FILTER (year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END < fiscal_year) AS late_actions
FROM typed
GROUP BY ALL
