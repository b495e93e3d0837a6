-- Work mode of first-page-board offers from keywords in description, duties and location.
WITH b AS (
  SELECT ingested_at, fingerprint,
         lower(coalesce(CASE WHEN json_type(payload, '$.offer_description') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.offer_description' END, '') || ' ' || coalesce(CASE WHEN json_type(payload, '$.responsibilities') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.responsibilities' END, '')
               || ' ' || coalesce(CASE WHEN json_type(payload, '$.location') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.location' END, '')) AS blob
  FROM bronze_offers WHERE source = 'solidjobs' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT ingested_at, fingerprint,
       CASE WHEN contains(blob, 'zdaln') OR contains(blob, 'remote') THEN 'remote'
            WHEN contains(blob, 'hybrid') OR contains(blob, 'hybryd') THEN 'hybrid'
            WHEN contains(blob, 'on-site') OR contains(blob, 'biuro') OR contains(blob, 'office')
                 OR contains(blob, 'stacjonar') THEN 'office'
            ELSE 'unspecified' END AS work_mode
FROM b
