-- The skills list of every stored object payload as strings (requiredSkills, tech_stack or tech_required by board).
SELECT source, ingested_at, fingerprint,
       coalesce(CASE source WHEN 'justjoinit' THEN list_filter(list_transform(CASE WHEN json_type(payload, '$.requiredSkills') = 'ARRAY' THEN CAST(payload -> '$.requiredSkills' AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL)
                            WHEN 'solidjobs' THEN list_filter(list_transform(CASE WHEN json_type(payload, '$.tech_stack') = 'ARRAY' THEN CAST(payload -> '$.tech_stack' AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL)
                            WHEN 'theprotocol' THEN list_filter(list_transform(CASE WHEN json_type(payload, '$.tech_required') = 'ARRAY' THEN CAST(payload -> '$.tech_required' AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL) END, []) AS items
FROM bronze_offers WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
