-- Linearly interpolated quantiles of yearly births across regions per year.
WITH q AS (
  SELECT CAST(year AS INT) AS year,
         quantile_cont(births, [0.005, 0.025, 0.05, 0.5, 0.95, 0.975, 0.995]) AS qs
  FROM population_accounts WHERE grain = 'yearly' AND births IS NOT NULL GROUP BY 1
)
SELECT year, CAST([0.005, 0.025, 0.05, 0.5, 0.95, 0.975, 0.995][i] AS DOUBLE) AS prob, CAST(qs[i] AS DOUBLE) AS value
FROM q, range(1, 8) t(i)
