-- The ten largest recipients of each July-June fiscal year and their share of its obligations.
WITH valid AS (
  SELECT DISTINCT * FROM award_actions
  WHERE (action_date IS NULL
         OR (regexp_full_match(action_date, '\d{4}-\d{2}-\d{2}')
             AND try_strptime(action_date, '%Y-%m-%d') IS NOT NULL))
    AND (federal_action_obligation IS NULL OR federal_action_obligation = ''
         OR regexp_full_match(federal_action_obligation, '-?\d+(\.\d{1,2})?'))
), typed AS (
  SELECT CAST(action_date AS DATE) AS action_date, recipient_name,
         CAST(NULLIF(federal_action_obligation, '') AS DECIMAL(20,2)) AS amt
  FROM valid
), dated AS (
  SELECT CAST(year(action_date) + CASE WHEN month(action_date) >= 7 THEN 1 ELSE 0 END AS INT) AS fiscal_year,
         recipient_name, amt
  FROM typed WHERE action_date IS NOT NULL
), totals AS (
  SELECT fiscal_year, COALESCE(SUM(amt), 0) AS year_total FROM dated GROUP BY 1
), ranked AS (
  SELECT fiscal_year, recipient_name, amount,
         row_number() OVER (PARTITION BY fiscal_year ORDER BY amount DESC, recipient_name COLLATE "C" ASC) AS rank
  FROM (SELECT fiscal_year, recipient_name, COALESCE(SUM(amt), 0) AS amount
        FROM dated WHERE recipient_name IS NOT NULL GROUP BY 1, 2)
), leaders AS (
  SELECT r.*, t.year_total,
         SUM(amount) OVER (PARTITION BY r.fiscal_year ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
  FROM ranked r JOIN totals t USING (fiscal_year)
  WHERE rank <= 10
)
SELECT fiscal_year, CAST(rank AS INT) AS rank, recipient_name,
       CAST(amount AS DOUBLE) AS federal_action_obligation, CAST(year_total AS DOUBLE) AS year_total,
       CAST(amount AS DOUBLE) / NULLIF(CAST(year_total AS DOUBLE), 0) AS share,
       CAST(cumulative AS DOUBLE) / NULLIF(CAST(year_total AS DOUBLE), 0) AS cumulative_share
FROM leaders
