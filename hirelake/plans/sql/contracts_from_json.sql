-- Typed contracts of every API offer.
SELECT ingested_at, fingerprint, list_transform(coalesce(CASE WHEN json_type(payload, '$.employmentTypes') = 'ARRAY' THEN CAST(payload -> '$.employmentTypes' AS JSON[]) END, []), lambda e: {
         'type': coalesce(lower(CASE WHEN json_type(e, '$.type') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN e ->> '$.type' END), 'undefined'),
         'unit': lower(CASE WHEN json_type(e, '$.unit') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN e ->> '$.unit' END),
         'salary_min': CASE WHEN json_type(e, '$.from') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                            THEN TRY_CAST(e ->> '$.from' AS DECIMAL(38, 9)) END,
         'salary_max': CASE WHEN json_type(e, '$.to') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                            THEN TRY_CAST(e ->> '$.to' AS DECIMAL(38, 9)) END,
         'is_gross': CASE WHEN json_type(e, '$.gross') IN ('BOOLEAN', 'VARCHAR') AND lower(e ->> '$.gross') IN ('true', 'false')
                          THEN lower(e ->> '$.gross') = 'true' END}) AS contracts
FROM bronze_offers WHERE source = 'justjoinit' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
