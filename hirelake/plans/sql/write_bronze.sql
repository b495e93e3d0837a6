-- Every bronze row with its UTC ingestion day, duplicates included.
SELECT source, payload, ingested_at, fingerprint, CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date
FROM bronze_offers
