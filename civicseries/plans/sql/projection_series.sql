-- Projected components with decoded period ordinals, Spanish names and natural change.
SELECT region_code, grain,
       CASE grain WHEN 'monthly' THEN strftime(DATE '1970-01-01' + to_months(CAST(period AS INT)), '%Y-%m')
                  WHEN 'quarterly' THEN CAST(1970 + period // 4 AS VARCHAR) || 'Q' || CAST(period % 4 + 1 AS VARCHAR)
                  WHEN 'yearly' THEN CAST(1970 + period AS VARCHAR) END AS time_period,
       births AS nacimientos, deaths AS muertes, net_migration AS migraciones, population AS populacion,
       births - deaths AS cambio_natural, pop_change
FROM population_projections
