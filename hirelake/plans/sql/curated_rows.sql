-- Recent keyed sightings with raw title, company, city and a safely parsed publish time.
WITH r AS (
  SELECT fingerprint, source, payload, ingested_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN CASE WHEN json_type(payload, '$.title') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.title' END END AS title,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN CASE WHEN json_type(payload, '$.companyName') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.companyName' END END AS company,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN CASE WHEN json_type(payload, '$.city') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.city' END END AS city,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN CASE WHEN json_type(payload, '$.publishedAt') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.publishedAt' END END AS published
  FROM bronze_offers
  WHERE fingerprint <> '' AND CAST(timezone('UTC', ingested_at) AS DATE) >=
        (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM bronze_offers) - INTERVAL 1 DAY
)
SELECT fingerprint, source, title, company, city,
       CASE WHEN regexp_full_match(published, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(published, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN published
                               ELSE published || 'Z' END AS TIMESTAMPTZ) END AS published_at,
       payload, ingested_at
FROM r
