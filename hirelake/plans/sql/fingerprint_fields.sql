-- Recomputed page-board offer keys compared with the stored ones (NULL written as None).
WITH f AS (
  SELECT source, ingested_at, fingerprint AS stored,
         sha1(coalesce(CASE WHEN coalesce(json_type(payload, '$.title'), 'NULL') <> 'NULL' THEN payload ->> '$.title' END, 'None') || '|' || coalesce(CASE WHEN coalesce(json_type(payload, '$.company'), 'NULL') <> 'NULL' THEN payload ->> '$.company' END, 'None') || '|' || coalesce(CASE WHEN coalesce(json_type(payload, '$.location'), 'NULL') <> 'NULL' THEN payload ->> '$.location' END, 'None') || '|' || coalesce(CASE WHEN coalesce(json_type(payload, '$.url'), 'NULL') <> 'NULL' THEN payload ->> '$.url' END, 'None')) AS computed
  FROM bronze_offers WHERE source IN ('solidjobs', 'theprotocol') AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT source, ingested_at, stored, computed, coalesce(stored = computed, false) AS matches FROM f
