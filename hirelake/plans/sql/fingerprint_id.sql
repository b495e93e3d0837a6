-- Recomputed API offer keys compared with the stored ones.
WITH f AS (
  SELECT ingested_at, fingerprint AS stored,
         CASE WHEN json_type(payload, '$.guid') = 'VARCHAR' THEN payload ->> '$.guid' END AS guid,
         CASE WHEN json_type(payload, '$.slug') = 'VARCHAR' THEN payload ->> '$.slug' END AS slug,
         coalesce(CASE WHEN json_type(payload, '$.title') = 'VARCHAR' THEN payload ->> '$.title' END, '') AS title,
         coalesce(CASE WHEN json_type(payload, '$.companyName') = 'VARCHAR' THEN payload ->> '$.companyName' END, '') AS company
  FROM bronze_offers WHERE source = 'justjoinit' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT ingested_at, stored,
       sha1(coalesce(nullif(guid, ''), nullif(slug, ''), title || '|' || company)) AS computed,
       coalesce(stored = sha1(coalesce(nullif(guid, ''), nullif(slug, ''), title || '|' || company)), false) AS matches
FROM f
