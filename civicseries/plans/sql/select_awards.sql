-- Grant-type rows (02-05) of October fiscal year 2020 performed in Isla Serena.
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
SELECT assistance_transaction_unique_key, action_date, federal_action_obligation, assistance_type_code,
       awarding_agency_name, recipient_name
FROM typed
WHERE action_date BETWEEN DATE '2019-10-01' AND DATE '2020-09-30'
  AND assistance_type_code IN ('02', '03', '04', '05')
  AND upper(regexp_replace(primary_place_of_performance_state_name, '^\s+|\s+$', '', 'g')) = 'ISLA SERENA'
