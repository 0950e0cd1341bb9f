-- Every ledger cell, nulls included, with its side.
SELECT entity, CAST(unnamed_0 AS BIGINT) AS unnamed_0, year,
       CASE WHEN lower(code) LIKE 'e%' THEN 'spending' WHEN lower(code) LIKE 'r%' THEN 'revenue' END AS side,
       lower(code) AS code, amount
FROM ledger_months UNPIVOT INCLUDE NULLS (amount FOR code IN (COLUMNS(* EXCLUDE (unnamed_0, entity, year))))
