-- Chart label of every dictionary account: a final spending code in parentheses, underscores as
-- spaces, and every letter after a non-letter raised.
WITH names AS (
  SELECT code, min(account) AS account FROM (
    SELECT code, CASE WHEN count(DISTINCT code) OVER (PARTITION BY label) > 1 THEN label || '_' || code ELSE label END AS account
    FROM (SELECT DISTINCT regexp_replace(lower(name), '^\s+|\s+$', '', 'g') AS code, regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(regexp_replace(replace(translate(regexp_replace(regexp_replace(lower(varlab), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), 'áéíóú', 'aeiou'), 'ñ', 'n'), '[(),]', '', 'g'), '$', 'dollar'), '%', 'porcentaje'), '#', 'number'), '[./\- ]', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') AS label FROM ledger_labels)
  ) GROUP BY code
), coded AS (
  SELECT DISTINCT account, replace(regexp_replace(account, '_e(\d{4})$', ' (\1)'), '_', ' ') AS s FROM names
)
SELECT account,
       array_to_string(list_transform(range(1, length(s) + 1), lambda i:
         CASE WHEN i = 1 OR NOT regexp_matches(substr(s, i - 1, 1), '^\p{L}$')
              THEN upper(substr(s, i, 1)) ELSE lower(substr(s, i, 1)) END), '') AS display
FROM coded
