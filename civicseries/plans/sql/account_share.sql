-- Each account's share of its side's published total per entity and July-June fiscal year.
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
sums AS (
  SELECT entity, CAST(year(date) + CASE WHEN month(date) >= 7 THEN 1 ELSE 0 END AS INT) AS fiscal_year,
         side, account, sum(amount) AS amount
  FROM acc WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT entity, fiscal_year, side, account, amount, side_total,
       amount / NULLIF(side_total, 0) AS share
FROM (SELECT *, max(CASE WHEN account IN ('expenditures', 'revenues') THEN amount END)
                  OVER (PARTITION BY entity, fiscal_year, side) AS side_total FROM sums)
WHERE account NOT IN ('expenditures', 'revenues')
