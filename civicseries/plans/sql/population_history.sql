-- Population accounts with Spanish component names, natural change and period text.
SELECT region_code, grain,
       CASE grain WHEN 'monthly' THEN CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR)
                  WHEN 'quarterly' THEN CAST(year AS VARCHAR) || '-q' || CAST(quarter AS VARCHAR)
                  WHEN 'yearly' THEN CAST(year AS VARCHAR)
                  WHEN 'fiscal' THEN CAST(fiscal_year AS VARCHAR) END AS time_period,
       births AS nacimientos, deaths AS muertes, migration AS migraciones, population AS populacion,
       births - deaths AS cambio_natural
FROM population_accounts
