-- Publish time and category id of API offers, NULL where they do not parse.
SELECT ingested_at, fingerprint, CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.publishedAt') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.publishedAt' END, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(CASE WHEN json_type(payload, '$.publishedAt') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.publishedAt' END, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN CASE WHEN json_type(payload, '$.publishedAt') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.publishedAt' END ELSE CASE WHEN json_type(payload, '$.publishedAt') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.publishedAt' END || 'Z' END AS TIMESTAMPTZ) END AS published_at, CASE WHEN json_type(payload, '$.categoryId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload ->> '$.categoryId' AS BIGINT) WHEN json_type(payload, '$.categoryId') = 'VARCHAR' AND regexp_full_match(payload ->> '$.categoryId', '[0-9]+') THEN TRY_CAST(payload ->> '$.categoryId' AS BIGINT) END AS category_id
FROM bronze_offers WHERE source = 'justjoinit' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
