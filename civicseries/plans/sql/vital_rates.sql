-- Events over exposure per population, year and age; cells present on either side are kept.
WITH c AS (SELECT * FROM vital_counts WHERE kind = 'count'),
     e AS (SELECT * FROM vital_counts WHERE kind = 'exposure')
SELECT COALESCE(c.region_code, e.region_code) AS region_code, COALESCE(c.measure, e.measure) AS measure,
       COALESCE(c.sex, e.sex) AS sex, CAST(COALESCE(c.year, e.year) AS INT) AS year,
       CAST(COALESCE(c.age, e.age) AS INT) AS age, c.value AS count, e.value AS exposure,
       c.value / NULLIF(e.value, 0) AS rate
FROM c FULL OUTER JOIN e
  ON c.region_code = e.region_code AND c.measure = e.measure AND c.sex = e.sex
 AND c.year = e.year AND c.age = e.age
