-- Agency menu: Total, then distinct agency slugs in binary order.
WITH slugs AS (
  SELECT DISTINCT regexp_replace(regexp_replace(lower(awarding_agency_name), '^\s+|\s+$', '', 'g'), '\s+', '_', 'g') AS agency FROM award_actions WHERE awarding_agency_name IS NOT NULL
)
SELECT 'Total' AS agency, 1 AS position
UNION ALL
SELECT agency, CAST(1 + row_number() OVER (ORDER BY agency COLLATE "C") AS INT) FROM slugs
