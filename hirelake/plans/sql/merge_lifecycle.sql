-- The lifecycle table after one daily merge of recent sightings.
WITH r AS (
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
), s AS (
  SELECT fingerprint, min(ingested_at) AS earliest,
         max(ingested_at) AS latest_at,
         arg_max(payload, (ingested_at, payload, source)) AS payload,
         arg_max(source, (ingested_at, payload, source)) AS source,
         arg_max(title, (ingested_at, payload)) FILTER (WHERE title IS NOT NULL) AS title,
         arg_max(company, (ingested_at, payload)) FILTER (WHERE company IS NOT NULL) AS company,
         arg_max(city, (ingested_at, payload)) FILTER (WHERE city IS NOT NULL) AS city,
         arg_max(published_at, (ingested_at, payload)) FILTER (WHERE published_at IS NOT NULL) AS published_at
  FROM r GROUP BY fingerprint
)
SELECT coalesce(t.fingerprint, s.fingerprint) AS fingerprint,
       CASE WHEN t.fingerprint IS NOT NULL THEN t.source ELSE s.source END AS source,
       CASE WHEN t.fingerprint IS NOT NULL AND s.fingerprint IS NOT NULL THEN coalesce(s.title, t.title)
            WHEN s.fingerprint IS NOT NULL THEN s.title ELSE t.title END AS title,
       CASE WHEN t.fingerprint IS NOT NULL AND s.fingerprint IS NOT NULL THEN coalesce(s.company, t.company)
            WHEN s.fingerprint IS NOT NULL THEN s.company ELSE t.company END AS company,
       CASE WHEN t.fingerprint IS NOT NULL AND s.fingerprint IS NOT NULL THEN coalesce(s.city, t.city)
            WHEN s.fingerprint IS NOT NULL THEN s.city ELSE t.city END AS city,
       CASE WHEN t.fingerprint IS NOT NULL AND s.fingerprint IS NOT NULL THEN coalesce(s.published_at, t.published_at)
            WHEN s.fingerprint IS NOT NULL THEN s.published_at ELSE t.published_at END AS published_at,
       CASE WHEN s.fingerprint IS NOT NULL THEN s.payload ELSE t.payload END AS payload,
       CASE WHEN t.fingerprint IS NOT NULL THEN t.first_seen ELSE s.earliest END AS first_seen,
       CASE WHEN t.fingerprint IS NOT NULL AND s.fingerprint IS NOT NULL THEN greatest(t.last_seen, s.latest_at)
            WHEN s.fingerprint IS NOT NULL THEN s.latest_at ELSE t.last_seen END AS last_seen,
       CASE WHEN s.fingerprint IS NOT NULL THEN true ELSE t.is_active END AS is_active
FROM curated_jobs t FULL OUTER JOIN s ON t.fingerprint = s.fingerprint
