-- Distinct valid award rows in the streaming store's columns.
WITH valid AS (
  SELECT DISTINCT * FROM award_actions
  WHERE (action_date IS NULL
         OR (regexp_full_match(action_date, '\d{4}-\d{2}-\d{2}')
             AND try_strptime(action_date, '%Y-%m-%d') IS NOT NULL))
    AND (federal_action_obligation IS NULL OR federal_action_obligation = ''
         OR regexp_full_match(federal_action_obligation, '-?\d+(\.\d{1,2})?'))
)
SELECT assistance_transaction_unique_key, CAST(action_date AS DATE) AS action_date, fiscal_year,
       CAST(NULLIF(federal_action_obligation, '') AS DECIMAL(20,2)) AS federal_action_obligation,
       awarding_agency_name, recipient_name, assistance_type_code
FROM valid
