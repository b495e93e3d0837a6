-- Category name of every API offer by its safely parsed id.
WITH o AS (
  SELECT ingested_at, fingerprint,
         CASE WHEN json_type(payload, '$.categoryId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(payload ->> '$.categoryId' AS BIGINT)
              WHEN json_type(payload, '$.categoryId') = 'VARCHAR' AND regexp_full_match(payload ->> '$.categoryId', '[0-9]+')
              THEN TRY_CAST(payload ->> '$.categoryId' AS BIGINT) END AS category_id
  FROM bronze_offers WHERE source = 'justjoinit' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), cats AS (SELECT category_id, min(category_name) AS category FROM job_categories GROUP BY category_id)
SELECT o.ingested_at, o.fingerprint, o.category_id, cats.category FROM o LEFT JOIN cats USING (category_id)
