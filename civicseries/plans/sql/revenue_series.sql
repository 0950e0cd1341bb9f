-- Monthly total revenues per entity, every month of each year with revenue rows, zero-filled.
WITH names AS (
  SELECT code, min(account) AS account FROM (
    SELECT code, CASE WHEN count(DISTINCT code) OVER (PARTITION BY label) > 1 THEN label || '_' || code ELSE label END AS account
    FROM (SELECT DISTINCT regexp_replace(lower(name), '^\s+|\s+$', '', 'g') AS code, regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(regexp_replace(replace(translate(regexp_replace(regexp_replace(lower(varlab), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), 'áéíóú', 'aeiou'), 'ñ', 'n'), '[(),]', '', 'g'), '$', 'dollar'), '%', 'porcentaje'), '#', 'number'), '[./\- ]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') AS label FROM ledger_labels)
  ) GROUP BY code
), latest AS (
  SELECT * FROM ledger_months
  QUALIFY row_number() OVER (PARTITION BY entity, make_date(CAST(regexp_extract(year, '^\s*(\d+)', 1) AS INT),
                                                    CAST(regexp_extract(year, '(\d+)\s*$', 1) AS INT), 1)
                             ORDER BY unnamed_0 DESC) = 1
), ll AS (
  SELECT entity, make_date(CAST(regexp_extract(year, '^\s*(\d+)', 1) AS INT),
                           CAST(regexp_extract(year, '(\d+)\s*$', 1) AS INT), 1) AS date,
         lower(trim(code)) AS code, amount
  FROM (UNPIVOT latest ON COLUMNS(* EXCLUDE (unnamed_0, entity, year)) INTO NAME code VALUE amount)
), acc AS (
  SELECT entity, CASE WHEN code LIKE 'e%' THEN 'spending' ELSE 'revenue' END AS side,
         CASE WHEN code IN ('expenditures', 'revenues') THEN code ELSE n.account END AS account, date, amount
  FROM ll LEFT JOIN names n USING (code)
  WHERE code IN ('expenditures', 'revenues') OR n.code IS NOT NULL
),
rows AS (SELECT entity, date, CASE WHEN account = 'revenues' THEN amount END AS v FROM acc WHERE side = 'revenue'),
years AS (SELECT DISTINCT entity, year(date) AS y FROM rows),
grid AS (SELECT entity, y, m FROM years, range(1, 13) t(m)),
sums AS (SELECT entity, year(date) AS y, month(date) AS m, sum(v) AS v FROM rows GROUP BY ALL)
SELECT g.entity, strftime(make_date(g.y, g.m, 1), '%Y-%b') AS time_period,
       strftime(make_date(g.y, g.m, 1), '%B') AS month_name, CAST(g.y AS INT) AS year,
       CAST(COALESCE(s.v, 0) AS DOUBLE) AS value
FROM grid g LEFT JOIN sums s USING (entity, y, m)
