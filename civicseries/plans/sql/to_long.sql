-- One row per account row and component, nulls kept.
SELECT region_code, grain, year, month, quarter, fiscal_year, 'births' AS variable, births AS value FROM population_accounts
UNION ALL
SELECT region_code, grain, year, month, quarter, fiscal_year, 'deaths', deaths FROM population_accounts
UNION ALL
SELECT region_code, grain, year, month, quarter, fiscal_year, 'migration', migration FROM population_accounts
