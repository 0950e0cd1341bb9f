-- Each distinct period ordinal as text and first day of the period.
SELECT DISTINCT grain, period,
       CASE grain WHEN 'monthly' THEN strftime(DATE '1970-01-01' + to_months(CAST(period AS INT)), '%Y-%m')
                  WHEN 'quarterly' THEN CAST(1970 + period // 4 AS VARCHAR) || 'Q' || CAST(period % 4 + 1 AS VARCHAR)
                  WHEN 'yearly' THEN CAST(1970 + period AS VARCHAR) END AS time_period,
       CAST(CASE grain WHEN 'monthly' THEN DATE '1970-01-01' + to_months(CAST(period AS INT))
                       WHEN 'quarterly' THEN DATE '1970-01-01' + to_months(CAST(period * 3 AS INT))
                       WHEN 'yearly' THEN DATE '1970-01-01' + to_years(CAST(period AS INT)) END AS DATE) AS start_date
FROM population_projections
