-- New API-board offers per skill and Monday-based UTC week of each key's first sighting.
WITH k AS (
  SELECT fingerprint, min(ingested_at) AS first_seen, arg_max(payload, (ingested_at, payload)) AS payload
  FROM bronze_offers WHERE source = 'justjoinit' AND fingerprint <> '' GROUP BY fingerprint
), s AS (
  SELECT DISTINCT fingerprint,
         CAST(date_trunc('week', CAST(timezone('UTC', first_seen) AS DATE)) AS DATE) AS week,
         unnest(list_filter(list_transform(CASE WHEN json_valid(payload) AND json_type(payload, '$.requiredSkills') = 'ARRAY'
                                                THEN CAST(payload -> '$.requiredSkills' AS JSON[]) ELSE [] END,
                                           lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END),
                            lambda x: x IS NOT NULL)) AS skill
  FROM k
)
SELECT week, skill, count(*) AS new_offers FROM s GROUP BY ALL
