-- Daily quality counts of bronze per board.
SELECT source, CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS rows,
       count(*) - count(DISTINCT (source, payload, ingested_at, fingerprint)) AS duplicate_rows,
       count(*) FILTER (WHERE fingerprint IS NULL OR fingerprint = '') AS missing_key,
       count(*) FILTER (WHERE NOT coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)) AS bad_payload,
       count(*) FILTER (WHERE NOT coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT'
                                           AND json_type(payload, '$.title') = 'VARCHAR', false)) AS no_title,
       count(DISTINCT CASE WHEN fingerprint <> '' THEN fingerprint END) AS offers
FROM bronze_offers GROUP BY ALL
