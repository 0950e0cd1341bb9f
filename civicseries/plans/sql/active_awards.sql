-- Awards running on each day per awarding agency: every day is compared with every award.
WITH results AS (
  SELECT request_id, page, fetched_at,
         unnest(from_json(body, '{"results": [{"internal_id": "BIGINT", "Start Date": "VARCHAR", "End Date": "VARCHAR",
             "Award Amount": "DOUBLE", "Awarding Agency": "VARCHAR"}]}').results) AS r
  FROM award_pages
), latest AS (
  SELECT arg_max(r, (fetched_at, request_id, page)) AS x
  FROM results WHERE r.internal_id IS NOT NULL GROUP BY r.internal_id
), awards AS (
  SELECT regexp_replace(regexp_replace(lower(x."Awarding Agency"), '^\s+|\s+$', '', 'g'), '\s+', '_', 'g') AS agency,
         CAST(try_strptime(x."Start Date", '%Y-%m-%d') AS DATE) AS s, CAST(try_strptime(x."End Date", '%Y-%m-%d') AS DATE) AS e,
         x."Award Amount" AS amount
  FROM latest
), counted AS (
  SELECT * FROM awards WHERE s IS NOT NULL AND (e IS NULL OR e >= s)
), days AS (
  SELECT agency, CAST(unnest(generate_series(min(s), (SELECT max(greatest(s, e)) FROM counted), INTERVAL 1 DAY)) AS DATE) AS day
  FROM counted GROUP BY agency
)
SELECT d.agency, d.day, count(c.s) AS awards, CAST(coalesce(sum(CAST(c.amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS award_amount
FROM days d LEFT JOIN counted c
  ON d.agency IS NOT DISTINCT FROM c.agency AND d.day >= c.s AND (c.e IS NULL OR d.day <= c.e)
GROUP BY d.agency, d.day
