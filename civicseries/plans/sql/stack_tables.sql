-- Yearly history and yearly projections stacked with their origin.
SELECT region_code, CAST(year AS INT) AS year, 'history' AS origin, births, deaths, migration, population
FROM population_accounts WHERE grain = 'yearly'
UNION ALL
SELECT region_code, CAST(1970 + period AS INT), 'projection', births, deaths, net_migration, population
FROM population_projections WHERE grain = 'yearly'
