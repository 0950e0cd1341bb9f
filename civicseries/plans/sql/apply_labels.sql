-- Non-null account cells with their dictionary name.
WITH names AS (
  SELECT code, min(account) AS account FROM (
    SELECT code, CASE WHEN count(DISTINCT code) OVER (PARTITION BY label) > 1 THEN label || '_' || code ELSE label END AS account
    FROM (SELECT DISTINCT regexp_replace(lower(name), '^\s+|\s+$', '', 'g') AS code, regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(regexp_replace(replace(translate(regexp_replace(regexp_replace(lower(varlab), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), 'áéíóú', 'aeiou'), 'ñ', 'n'), '[(),]', '', 'g'), '$', 'dollar'), '%', 'porcentaje'), '#', 'number'), '[./\- ]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') AS label FROM ledger_labels)
  ) GROUP BY code
), long AS (
  SELECT entity, CAST(unnamed_0 AS BIGINT) AS unnamed_0, year, lower(trim(code)) AS code, amount
  FROM (UNPIVOT ledger_months ON COLUMNS(* EXCLUDE (unnamed_0, entity, year)) INTO NAME code VALUE amount)
)
SELECT l.entity, l.unnamed_0, l.year, l.code, n.account, l.amount
FROM long l LEFT JOIN names n USING (code)
WHERE l.code NOT IN ('expenditures', 'revenues')
