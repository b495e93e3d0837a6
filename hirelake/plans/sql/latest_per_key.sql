-- Newest row per non-empty fingerprint; ties to the greatest payload text.
SELECT fingerprint, source, payload, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY fingerprint
                               ORDER BY ingested_at DESC, payload DESC, source DESC) AS rn
  FROM bronze_offers
  WHERE fingerprint IS NOT NULL AND fingerprint <> ''
) WHERE rn = 1
