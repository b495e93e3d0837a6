-- First and last sighting, distinct UTC days and sightings per board and non-empty key.
SELECT source, fingerprint, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       count(DISTINCT CAST(timezone('UTC', ingested_at) AS DATE)) AS days_seen, count(*) AS sightings
FROM bronze_offers
WHERE fingerprint IS NOT NULL AND fingerprint <> ''
GROUP BY source, fingerprint
