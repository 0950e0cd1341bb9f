-- Transformed rates minus each age's mean over the population's years (null z excluded).
WITH rates AS (
  SELECT region_code, measure, sex, CAST(year AS INT) AS year, CAST(age AS INT) AS age,
         max(CASE WHEN kind = 'count' THEN value END)
           / NULLIF(max(CASE WHEN kind = 'exposure' THEN value END), 0) AS rate
  FROM vital_counts GROUP BY ALL
), z AS (
  SELECT region_code, measure, sex, year, age,
         CASE WHEN rate > 0 THEN CASE measure WHEN 'mortality' THEN ln(rate)
                                              WHEN 'fertility' THEN (pow(rate, 0.21) - 1) / 0.21 END END AS z
  FROM rates
), lv AS (
  SELECT *, avg(z) OVER (PARTITION BY region_code, measure, sex, age) AS level FROM z WHERE z IS NOT NULL
)
SELECT region_code, measure, sex, year, age, level, z - level AS centered FROM lv
