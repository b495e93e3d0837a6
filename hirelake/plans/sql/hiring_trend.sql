-- New offers per board and UTC day of each key's first sighting (lifecycle or bronze).
WITH b AS (
  SELECT fingerprint, min(ingested_at) AS b_first,
         arg_min(source, (ingested_at, source)) AS b_source
  FROM bronze_offers WHERE fingerprint IS NOT NULL AND fingerprint <> '' GROUP BY fingerprint
), k AS (
  SELECT coalesce(c.fingerprint, b.fingerprint) AS fingerprint,
         coalesce(c.source, b.b_source) AS source,
         least(coalesce(c.first_seen, b.b_first), coalesce(b.b_first, c.first_seen)) AS first_seen
  FROM curated_jobs c FULL OUTER JOIN b ON c.fingerprint = b.fingerprint
)
SELECT source, CAST(timezone('UTC', first_seen) AS DATE) AS day, count(*) AS new_offers
FROM k GROUP BY ALL
