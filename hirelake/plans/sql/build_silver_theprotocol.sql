-- The second page board's silver table filled from its recent bronze rows (empty target).
WITH recent AS (
  SELECT * FROM bronze_offers
  WHERE source = 'theprotocol' AND fingerprint <> ''
    AND CAST(timezone('UTC', ingested_at) AS DATE) >=
        (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM bronze_offers) - INTERVAL 1 DAY
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fingerprint ORDER BY ingested_at DESC, payload DESC) AS rn
    FROM recent) WHERE rn = 1
)
SELECT fingerprint AS job_key, ingested_at, 'theprotocol' AS source_name, CAST(NULL AS VARCHAR) AS category,
       regexp_replace(CASE WHEN json_type(payload, '$.title') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.title' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
       regexp_replace(regexp_replace(CASE WHEN json_type(payload, '$.company') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.company' END, '(?is)[ \t\n\r\f]+(sp\.|spółka)[ \t\n\r\f]+.*$', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS company,
       coalesce(regexp_replace(CASE WHEN json_type(payload, '$.location') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.location' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Unknown') AS city,
       CASE lower(regexp_replace(CASE WHEN json_type(payload, '$.level') = 'VARCHAR' THEN regexp_replace(string_split(lower(payload ->> '$.level'), '/')[1], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') WHEN json_type(payload, '$.level') = 'ARRAY' THEN regexp_replace(lower(list_filter(list_transform(CAST(json_extract(payload, '$.level') AS JSON[]), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END), lambda x: x IS NOT NULL)[1]), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
           WHEN 'intern' THEN 'junior' WHEN 'internship' THEN 'junior' WHEN 'trainee' THEN 'junior'
           WHEN 'praktykant' THEN 'junior' WHEN 'stażysta' THEN 'junior' WHEN 'junior' THEN 'junior'
           WHEN 'jr' THEN 'junior' WHEN 'regular' THEN 'mid' WHEN 'mid' THEN 'mid' WHEN 'middle' THEN 'mid'
           WHEN 'mid-level' THEN 'mid' WHEN 'senior' THEN 'senior' WHEN 'sr' THEN 'senior'
           WHEN 'lead' THEN 'lead' WHEN 'tech lead' THEN 'lead' WHEN 'principal' THEN 'lead' WHEN 'staff' THEN 'lead'
           WHEN 'c_level' THEN 'c_level' WHEN 'c-level' THEN 'c_level' WHEN 'cto' THEN 'c_level'
           WHEN 'ceo' THEN 'c_level' WHEN 'vp' THEN 'c_level' WHEN 'head' THEN 'c_level'
           ELSE 'other' END AS seniority,
       'unknown' AS workplace,
       [{'type': 'unknown', 'unit': lower(coalesce(nullif(regexp_extract(regexp_replace(trim(regexp_replace(coalesce(CASE WHEN json_type(payload, '$.salary') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary' END, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([A-Z]{3})[ \t\n\r\f]*$', 1), ''), 'pln')), 'salary_min': CASE WHEN regexp_full_match(replace(nullif(regexp_extract(regexp_replace(trim(regexp_replace(coalesce(CASE WHEN json_type(payload, '$.salary') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary' END, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[ \t\n\r\f]*([0-9 \t\n\r\f]+)', 1), ''), ' ', ''), '[0-9]+') THEN TRY_CAST(replace(nullif(regexp_extract(regexp_replace(trim(regexp_replace(coalesce(CASE WHEN json_type(payload, '$.salary') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary' END, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[ \t\n\r\f]*([0-9 \t\n\r\f]+)', 1), ''), ' ', '') AS DECIMAL(38, 9)) END, 'salary_max': CASE WHEN regexp_full_match(replace(nullif(regexp_extract(regexp_replace(trim(regexp_replace(coalesce(CASE WHEN json_type(payload, '$.salary') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary' END, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[–-][ \t\n\r\f]*([0-9 \t\n\r\f]+)', 1), ''), ' ', ''), '[0-9]+') THEN TRY_CAST(replace(nullif(regexp_extract(regexp_replace(trim(regexp_replace(coalesce(CASE WHEN json_type(payload, '$.salary') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary' END, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[–-][ \t\n\r\f]*([0-9 \t\n\r\f]+)', 1), ''), ' ', '') AS DECIMAL(38, 9)) END, 'is_gross': CAST(NULL AS BOOLEAN)}] AS contracts,
       coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.tech_required') = 'ARRAY' THEN CAST(json_extract(payload, '$.tech_required') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), []) AS tech_stack,
       regexp_replace(CASE WHEN json_type(payload, '$.url') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.url' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS original_url,
       CASE WHEN len(coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.requirements.expected') = 'ARRAY' THEN CAST(json_extract(payload, '$.requirements.expected') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), [])) > 0 THEN array_to_string(coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.requirements.expected') = 'ARRAY' THEN CAST(json_extract(payload, '$.requirements.expected') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), []), chr(10)) END AS must_have,
       CASE WHEN len(coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.responsibilities') = 'ARRAY' THEN CAST(json_extract(payload, '$.responsibilities') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), [])) > 0 THEN array_to_string(coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.responsibilities') = 'ARRAY' THEN CAST(json_extract(payload, '$.responsibilities') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), []), chr(10)) END AS responsibilities,
       CASE WHEN len(coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.offered.offered') = 'ARRAY' THEN CAST(json_extract(payload, '$.offered.offered') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), []) || coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.offered.benefits') = 'ARRAY' THEN CAST(json_extract(payload, '$.offered.benefits') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), [])) > 0 THEN array_to_string(coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.offered.offered') = 'ARRAY' THEN CAST(json_extract(payload, '$.offered.offered') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), []) || coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.offered.benefits') = 'ARRAY' THEN CAST(json_extract(payload, '$.offered.benefits') AS JSON[]) END, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END), lambda x: x IS NOT NULL), []), chr(10)) END AS offer_description
FROM latest
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.title') = 'VARCHAR'
