-- Obligations for each of the sixteen selections of agency, award type, place and July-June fiscal year.
WITH valid AS (
  SELECT DISTINCT * FROM award_actions
  WHERE regexp_full_match(action_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(action_date, '%Y-%m-%d') IS NOT NULL
    AND (federal_action_obligation IS NULL OR federal_action_obligation = ''
         OR regexp_full_match(federal_action_obligation, '-?\d+(\.\d{1,2})?'))
), typed AS (
  SELECT regexp_replace(regexp_replace(lower(awarding_agency_name), '^\s+|\s+$', '', 'g'), '\s+', '_', 'g') AS agency,
         assistance_type_code AS award_type,
         regexp_replace(upper(primary_place_of_performance_county_name), '^\s+|\s+$', '', 'g') AS place,
         CAST(year(CAST(action_date AS DATE)) + CASE WHEN month(CAST(action_date AS DATE)) >= 7 THEN 1 ELSE 0 END AS INT) AS fiscal_year,
         CAST(NULLIF(federal_action_obligation, '') AS DECIMAL(20,2)) AS amount
  FROM valid
)
SELECT concat_ws(',', CASE WHEN GROUPING(agency) = 0 THEN 'agency' END, CASE WHEN GROUPING(award_type) = 0 THEN 'award_type' END,
                 CASE WHEN GROUPING(place) = 0 THEN 'place' END, CASE WHEN GROUPING(fiscal_year) = 0 THEN 'fiscal_year' END) AS grouped_by,
       agency, award_type, place, fiscal_year,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS federal_action_obligation, count(*) AS actions
FROM typed
GROUP BY CUBE (agency, award_type, place, fiscal_year)
