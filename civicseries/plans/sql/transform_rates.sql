-- Box-Cox (fertility, power 0.21) or log (mortality) of each rate, and the inverse.
WITH rates AS (
  SELECT region_code, measure, sex, CAST(year AS INT) AS year, CAST(age AS INT) AS age,
         max(CASE WHEN kind = 'count' THEN value END)
           / NULLIF(max(CASE WHEN kind = 'exposure' THEN value END), 0) AS rate
  FROM vital_counts GROUP BY ALL
), z AS (
  SELECT *, CASE measure WHEN 'fertility' THEN 0.21 WHEN 'mortality' THEN 0.0 END AS lam FROM rates
), t AS (
  SELECT *, CASE WHEN rate > 0 THEN CASE WHEN lam = 0 THEN ln(rate) ELSE (pow(rate, lam) - 1) / lam END END AS zz
  FROM z
)
SELECT region_code, measure, sex, year, age, zz AS z,
       CASE WHEN lam = 0 THEN exp(zz) ELSE pow(lam * zz + 1, 1 / lam) END AS back
FROM t
