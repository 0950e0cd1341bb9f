-- Every month of the monthly accounts in each dataset's label style.
WITH m AS (SELECT DISTINCT CAST(year AS INT) AS year, CAST(month AS INT) AS month,
                  make_date(CAST(year AS INT), CAST(month AS INT), 1) AS d
           FROM population_accounts WHERE grain = 'monthly' AND year IS NOT NULL AND month BETWEEN 1 AND 12),
s(style, qsep) AS (VALUES ('awards', 'q'), ('energy', '-q'), ('ledgers', '-q'), ('indicators', '-q'),
                          ('prices', '-q'), ('cycles', 'Q'), ('population', '-q'))
SELECT s.style, 'month' AS grain, m.year, m.month,
       CASE s.style WHEN 'awards' THEN strftime(m.d, '%Y%b') WHEN 'energy' THEN strftime(m.d, '%Y%b')
                    WHEN 'ledgers' THEN strftime(m.d, '%Y-%b')
                    WHEN 'population' THEN CAST(m.year AS VARCHAR) || '-' || CAST(m.month AS VARCHAR)
                    ELSE strftime(m.d, '%Y-%m') END AS label
FROM m, s WHERE s.style <> 'cycles'
UNION ALL
SELECT s.style, 'quarter', m.year, m.month, CAST(m.year AS VARCHAR) || s.qsep || CAST(quarter(m.d) AS VARCHAR)
FROM m, s
