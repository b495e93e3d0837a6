-- Page-board offers with a non-empty title and no error.
SELECT source, payload, ingested_at, fingerprint FROM bronze_offers
WHERE source IN ('solidjobs', 'theprotocol') AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND CASE WHEN json_type(payload, '$.title') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.title' END IS NOT NULL AND CASE WHEN json_type(payload, '$.title') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.title' END <> ''
  AND coalesce(json_type(payload, '$.error'), 'NULL') = 'NULL'
