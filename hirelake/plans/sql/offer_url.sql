-- Public offer URL of every API offer: the board prefix followed by the slug.
SELECT ingested_at, fingerprint,
       CASE WHEN json_type(payload, '$.slug') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
            THEN 'https://board-a.example/job-offer/' || (payload ->> '$.slug') END AS original_url
FROM bronze_offers WHERE source = 'justjoinit' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
