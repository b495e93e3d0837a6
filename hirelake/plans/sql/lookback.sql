-- Bronze rows dated on or after the day before the latest bronze day (UTC), duplicates kept.
SELECT source, payload, ingested_at, fingerprint
FROM bronze_offers
WHERE CAST(timezone('UTC', ingested_at) AS DATE) >=
      (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM bronze_offers) - INTERVAL 1 DAY
