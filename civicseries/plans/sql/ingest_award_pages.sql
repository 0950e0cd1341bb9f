-- One row per award result of the saved pages; a page saved more than once counts once, its latest copy supplying the values.
WITH results AS (
  SELECT request_id, page, fetched_at,
         unnest(from_json(body, '{"results": [{"internal_id": "BIGINT", "Award ID": "VARCHAR",
             "Recipient Name": "VARCHAR", "Start Date": "VARCHAR", "End Date": "VARCHAR",
             "Award Amount": "DOUBLE", "Award Type": "VARCHAR", "Awarding Agency": "VARCHAR",
             "Awarding Sub Agency": "VARCHAR", "Funding Agency": "VARCHAR",
             "Funding Sub Agency": "VARCHAR"}]}').results) AS r
  FROM award_pages
), latest AS (
  SELECT CAST(request_id AS BIGINT) AS request_id, CAST(page AS INT) AS page, r.internal_id AS internal_id,
         arg_max(r, fetched_at) AS x
  FROM results WHERE r.internal_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT request_id, page, internal_id, x."Award ID" AS award_id, x."Recipient Name" AS recipient_name,
       CAST(try_strptime(x."Start Date", '%Y-%m-%d') AS DATE) AS start_date,
       CAST(try_strptime(x."End Date", '%Y-%m-%d') AS DATE) AS end_date,
       x."Award Amount" AS award_amount, x."Award Type" AS award_type,
       x."Awarding Agency" AS awarding_agency, x."Awarding Sub Agency" AS awarding_sub_agency,
       x."Funding Agency" AS funding_agency, x."Funding Sub Agency" AS funding_sub_agency
FROM latest
