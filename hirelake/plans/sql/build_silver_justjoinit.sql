-- The API board's silver table after one daily merge.
WITH s AS (
WITH recent AS (
  SELECT * FROM bronze_offers
  WHERE source = 'justjoinit' AND fingerprint <> ''
    AND CAST(timezone('UTC', ingested_at) AS DATE) >=
        (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM bronze_offers) - INTERVAL 1 DAY
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fingerprint ORDER BY ingested_at DESC, payload DESC) AS rn
    FROM recent) WHERE rn = 1
), obj AS (
  SELECT fingerprint, ingested_at, CAST(payload AS JSON) AS p FROM latest
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.title') = 'VARCHAR'
), f AS (
  SELECT fingerprint, ingested_at, p,
         CASE WHEN json_type(p, '$.title') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN p ->> '$.title' END AS title,
         CASE WHEN json_type(p, '$.companyName') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN p ->> '$.companyName' END AS company,
         CASE WHEN json_type(p, '$.city') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN p ->> '$.city' END AS city,
         CASE WHEN json_type(p, '$.experienceLevel') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN p ->> '$.experienceLevel' END AS level,
         CASE WHEN json_type(p, '$.workplaceType') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN p ->> '$.workplaceType' END AS workplace,
         CASE WHEN json_type(p, '$.slug') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN p ->> '$.slug' END AS slug,
         CASE WHEN json_type(p, '$.categoryId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p ->> '$.categoryId' AS BIGINT)
              WHEN json_type(p, '$.categoryId') = 'VARCHAR' AND regexp_full_match(p ->> '$.categoryId', '[0-9]+')
              THEN TRY_CAST(p ->> '$.categoryId' AS BIGINT) END AS category_id,
         CASE WHEN json_type(p, '$.employmentTypes') = 'ARRAY' THEN CAST(p -> '$.employmentTypes' AS JSON[]) ELSE [] END AS types,
         CASE WHEN json_type(p, '$.requiredSkills') = 'ARRAY' THEN CAST(p -> '$.requiredSkills' AS JSON[]) ELSE [] END AS skills
  FROM obj
), cats AS (SELECT category_id, min(category_name) AS category FROM job_categories GROUP BY category_id)
SELECT f.fingerprint AS job_key, f.ingested_at, 'JustJoinIT' AS source_name, cats.category,
       regexp_replace(title, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
       regexp_replace(regexp_replace(company, '(?is)[ \t\n\r\f]+(sp\.|spółka)[ \t\n\r\f]+.*$', ''),
                      '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS company,
       coalesce(regexp_replace(city, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Unknown') AS city,
       coalesce(regexp_replace(level, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Other') AS seniority,
       lower(workplace) AS workplace,
       list_transform(types, lambda e: {
         'type': coalesce(lower(CASE WHEN json_type(e, '$.type') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN e ->> '$.type' END), 'undefined'),
         'unit': lower(CASE WHEN json_type(e, '$.unit') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN e ->> '$.unit' END),
         'salary_min': CASE WHEN json_type(e, '$.from') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                            THEN TRY_CAST(e ->> '$.from' AS DECIMAL(38, 9)) END,
         'salary_max': CASE WHEN json_type(e, '$.to') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                            THEN TRY_CAST(e ->> '$.to' AS DECIMAL(38, 9)) END,
         'is_gross': CASE WHEN json_type(e, '$.gross') IN ('BOOLEAN', 'VARCHAR') AND lower(e ->> '$.gross') IN ('true', 'false')
                          THEN lower(e ->> '$.gross') = 'true' END}) AS contracts,
       list_filter(list_transform(skills, lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END),
                   lambda x: x IS NOT NULL) AS tech_stack,
       'https://board-a.example/job-offer/' || slug AS original_url
FROM f LEFT JOIN cats ON cats.category_id = f.category_id
), t AS (SELECT job_key, ingested_at, source_name, category, title, company, city, seniority, workplace, contracts, tech_stack, original_url FROM silver_jobs WHERE source_name = 'JustJoinIT')
SELECT coalesce(t.job_key, s.job_key) AS job_key,
       CASE WHEN s.job_key IS NOT NULL THEN s.ingested_at ELSE t.ingested_at END AS ingested_at,
       CASE WHEN t.job_key IS NOT NULL THEN t.source_name ELSE s.source_name END AS source_name,
       CASE WHEN t.job_key IS NOT NULL THEN t.category ELSE s.category END AS category,
       CASE WHEN t.job_key IS NOT NULL THEN t.title ELSE s.title END AS title,
       CASE WHEN t.job_key IS NOT NULL THEN t.company ELSE s.company END AS company,
       CASE WHEN t.job_key IS NOT NULL THEN t.city ELSE s.city END AS city,
       CASE WHEN t.job_key IS NOT NULL THEN t.seniority ELSE s.seniority END AS seniority,
       CASE WHEN t.job_key IS NOT NULL THEN t.workplace ELSE s.workplace END AS workplace,
       CASE WHEN t.job_key IS NOT NULL THEN t.contracts ELSE s.contracts END AS contracts,
       CASE WHEN t.job_key IS NOT NULL THEN t.tech_stack ELSE s.tech_stack END AS tech_stack,
       CASE WHEN t.job_key IS NOT NULL THEN t.original_url ELSE s.original_url END AS original_url
FROM t FULL OUTER JOIN s ON t.job_key = s.job_key
