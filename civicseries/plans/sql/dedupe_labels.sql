-- Unique account name per dictionary code; colliding labels get the code appended.
WITH names AS (
  SELECT code, min(account) AS account FROM (
    SELECT code, CASE WHEN count(DISTINCT code) OVER (PARTITION BY label) > 1 THEN label || '_' || code ELSE label END AS account
    FROM (SELECT DISTINCT regexp_replace(lower(name), '^\s+|\s+$', '', 'g') AS code, regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(regexp_replace(replace(translate(regexp_replace(regexp_replace(lower(varlab), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), 'áéíóú', 'aeiou'), 'ñ', 'n'), '[(),]', '', 'g'), '$', 'dollar'), '%', 'porcentaje'), '#', 'number'), '[./\- ]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') AS label FROM ledger_labels)
  ) GROUP BY code
)
SELECT * FROM names
