-- Offers per board and UTC day of their last sighting, for offers not seen on the latest bronze day.
WITH last AS (
  SELECT source, fingerprint, max(CAST(timezone('UTC', ingested_at) AS DATE)) AS day
  FROM bronze_offers WHERE fingerprint <> '' GROUP BY ALL
)
SELECT source, day, count(*) AS closed_offers FROM last
WHERE day < (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM bronze_offers)
GROUP BY ALL
