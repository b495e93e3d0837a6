-- One row per element of each stored response's data array, with the next cursor.
WITH r AS (
  SELECT url, fetched_at, body FROM api_responses
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
)
SELECT url, fetched_at, CAST(i - 1 AS INTEGER) AS position, json_extract(body, '$.data[' || (i - 1) || ']') AS offer,
       CASE WHEN json_type(body, '$.meta.next.cursor') = 'VARCHAR' THEN body ->> '$.meta.next.cursor' END AS cursor
FROM r, range(1, CAST(json_array_length(body, '$.data') AS BIGINT) + 1) t(i)
