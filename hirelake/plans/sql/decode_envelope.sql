-- Every topic delivery decoded into the bronze columns, or the first failed check as reject_reason.
WITH m AS (
  SELECT message_id, delivery_attempt,
         CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0
              THEN try(from_base64(data)) END AS raw
  FROM topic_messages
), t AS (
  SELECT *, try(decode(raw)) AS txt FROM m
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS v
  FROM t
), k AS (
  SELECT *,
         CASE WHEN json_type(v, '$.ingested_at') = 'VARCHAR'
                   AND regexp_full_match(v ->> '$.ingested_at',
                       '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})')
              THEN TRY_CAST(replace(replace(v ->> '$.ingested_at', 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END AS ts
  FROM j
), r AS (
  SELECT *, CASE WHEN raw IS NULL THEN 'base64' WHEN txt IS NULL THEN 'utf8' WHEN v IS NULL THEN 'json'
                 WHEN coalesce(json_type(v, '$.payload'), 'NULL') = 'NULL' THEN 'payload'
                 WHEN ts IS NULL THEN 'time' END AS reject_reason
  FROM k
)
SELECT message_id, delivery_attempt,
       CASE WHEN reject_reason IS NULL AND json_type(v, '$.source') = 'VARCHAR' THEN v ->> '$.source' END AS source,
       CASE WHEN reject_reason IS NULL THEN CAST(json_extract(v, '$.payload') AS VARCHAR) END AS payload,
       CASE WHEN reject_reason IS NULL THEN ts END AS ingested_at,
       CASE WHEN reject_reason IS NULL AND json_type(v, '$.fingerprint') NOT IN ('ARRAY', 'OBJECT', 'NULL')
            THEN v ->> '$.fingerprint' END AS fingerprint,
       reject_reason
FROM r
