-- Unpadded monthly labels ordered by time.
WITH m AS (SELECT DISTINCT CAST(year AS INT) AS y, CAST(month AS INT) AS mo FROM population_accounts
           WHERE grain = 'monthly' AND year IS NOT NULL AND month BETWEEN 1 AND 12)
SELECT CAST(y AS VARCHAR) || '-' || CAST(mo AS VARCHAR) AS label, CAST(y * 100 + mo AS INT) AS sort_key,
       CAST(row_number() OVER (ORDER BY y * 100 + mo) AS INT) AS position
FROM m
