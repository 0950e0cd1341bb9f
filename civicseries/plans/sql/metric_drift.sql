-- Codes present only in the ledger columns or only in the dictionary.
WITH lc AS (SELECT DISTINCT lower(column_name) AS code FROM (DESCRIBE ledger_months)
            WHERE column_name NOT IN ('unnamed_0', 'entity', 'year', 'expenditures', 'revenues')),
dc AS (SELECT DISTINCT regexp_replace(lower(name), '^\s+|\s+$', '', 'g') AS code FROM ledger_labels)
SELECT code, 'not_in_dictionary' AS direction FROM (SELECT code FROM lc EXCEPT SELECT code FROM dc)
UNION ALL
SELECT code, 'not_in_ledger' FROM (SELECT code FROM dc EXCEPT SELECT code FROM lc)
