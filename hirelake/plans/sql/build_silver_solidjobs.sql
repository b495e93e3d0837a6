-- The first page board's silver table after one daily merge.
WITH s AS (
WITH recent AS (
  SELECT * FROM bronze_offers
  WHERE source = 'solidjobs' AND fingerprint <> ''
    AND CAST(timezone('UTC', ingested_at) AS DATE) >=
        (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM bronze_offers) - INTERVAL 1 DAY
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fingerprint ORDER BY ingested_at DESC, payload DESC) AS rn
    FROM recent) WHERE rn = 1
), rows AS (
  SELECT fingerprint AS job_key, ingested_at, 'Solid.jobs' AS source_name,
         regexp_replace(CASE WHEN json_type(payload, '$.category') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.category' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS category,
         regexp_replace(CASE WHEN json_type(payload, '$.title') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.title' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
         regexp_replace(regexp_replace(CASE WHEN json_type(payload, '$.company') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.company' END, '(?is)[ \t\n\r\f]+(sp\.|spółka)[ \t\n\r\f]+.*$', ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS company,
         coalesce(regexp_replace(CASE WHEN json_type(payload, '$.location') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.location' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Unknown') AS city,
         CASE lower(regexp_replace(CASE WHEN json_type(payload, '$.seniority') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.seniority' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
           WHEN 'intern' THEN 'junior' WHEN 'internship' THEN 'junior' WHEN 'trainee' THEN 'junior'
           WHEN 'praktykant' THEN 'junior' WHEN 'stażysta' THEN 'junior' WHEN 'junior' THEN 'junior'
           WHEN 'jr' THEN 'junior' WHEN 'regular' THEN 'mid' WHEN 'mid' THEN 'mid' WHEN 'middle' THEN 'mid'
           WHEN 'mid-level' THEN 'mid' WHEN 'senior' THEN 'senior' WHEN 'sr' THEN 'senior'
           WHEN 'lead' THEN 'lead' WHEN 'tech lead' THEN 'lead' WHEN 'principal' THEN 'lead' WHEN 'staff' THEN 'lead'
           WHEN 'c_level' THEN 'c_level' WHEN 'c-level' THEN 'c_level' WHEN 'cto' THEN 'c_level'
           WHEN 'ceo' THEN 'c_level' WHEN 'vp' THEN 'c_level' WHEN 'head' THEN 'c_level'
           ELSE 'other' END AS seniority,
         'unknown' AS workplace,
         [{'type': 'unknown', 'unit': lower(coalesce(nullif(regexp_extract(regexp_replace(CASE WHEN json_type(payload, '$.salary_raw') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary_raw' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([A-Z]{3})[ \t\n\r\f]*$', 1), ''), 'pln')), 'salary_min': CASE WHEN regexp_full_match(replace(nullif(regexp_extract(regexp_replace(CASE WHEN json_type(payload, '$.salary_raw') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary_raw' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[ \t\n\r\f]*([0-9 \t\n\r\f]+)', 1), ''), ' ', ''), '[0-9]+') THEN TRY_CAST(replace(nullif(regexp_extract(regexp_replace(CASE WHEN json_type(payload, '$.salary_raw') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary_raw' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[ \t\n\r\f]*([0-9 \t\n\r\f]+)', 1), ''), ' ', '') AS DECIMAL(38, 9)) END, 'salary_max': CASE WHEN regexp_full_match(replace(nullif(regexp_extract(regexp_replace(CASE WHEN json_type(payload, '$.salary_raw') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary_raw' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[–-][ \t\n\r\f]*([0-9 \t\n\r\f]+)', 1), ''), ' ', ''), '[0-9]+') THEN TRY_CAST(replace(nullif(regexp_extract(regexp_replace(CASE WHEN json_type(payload, '$.salary_raw') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.salary_raw' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[–-][ \t\n\r\f]*([0-9 \t\n\r\f]+)', 1), ''), ' ', '') AS DECIMAL(38, 9)) END, 'is_gross': CAST(NULL AS BOOLEAN)}] AS contracts,
         CASE WHEN json_type(payload, '$.tech_stack') = 'ARRAY'
              THEN list_filter(list_transform(CAST(payload -> '$.tech_stack' AS JSON[]),
                     lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END),
                     lambda x: x IS NOT NULL)
              ELSE [] END AS tech_stack,
         regexp_replace(CASE WHEN json_type(payload, '$.url') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.url' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS original_url,
         regexp_replace(CASE WHEN json_type(payload, '$.must_have') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.must_have' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS must_have,
         regexp_replace(CASE WHEN json_type(payload, '$.responsibilities') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.responsibilities' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS responsibilities,
         regexp_replace(CASE WHEN json_type(payload, '$.offer_description') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.offer_description' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS offer_description
  FROM latest WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.title') = 'VARCHAR'
)
SELECT * FROM rows WHERE category IS NOT NULL AND lower(category) <> 'null' AND category NOT IN ('Rekruter', 'Sprzedaż B2B', 'Transport i Spedycja', 'Pozostali specjaliści sprzedaży', 'Marketing', 'Księgowość', 'Zarządzanie', 'Prawo i Administracja', 'Analityka i Controlling', 'Konstrukcja i projektowanie', 'Utrzymywanie ruchu', 'Pozostali specjaliści logistyki', 'Inżynieria technologiczna', 'Pozostali specjaliści HR', 'Zakupy i Zaopatrzenie', 'Inżynieria jakości', 'Grafika i animacja', 'Mechatronika', 'SEO/SEM', 'Specjalista HR', 'Doradztwo', 'Copywriter', 'Rozwój i szkolenia', 'Backoffice', 'Ubezpieczenia', 'Łańcuch Dostaw', 'Pozostali specjaliści marketingu', 'Pozostali specjaliści finansów', 'Planowanie produkcji', 'Audyt i Compliance')
), t AS (SELECT job_key, ingested_at, source_name, category, title, company, city, seniority, workplace, contracts, tech_stack, original_url, must_have, responsibilities, offer_description FROM silver_jobs WHERE source_name = 'Solid.jobs')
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
       CASE WHEN t.job_key IS NOT NULL THEN t.original_url ELSE s.original_url END AS original_url,
       CASE WHEN t.job_key IS NOT NULL THEN t.must_have ELSE s.must_have END AS must_have,
       CASE WHEN t.job_key IS NOT NULL THEN t.responsibilities ELSE s.responsibilities END AS responsibilities,
       CASE WHEN t.job_key IS NOT NULL THEN t.offer_description ELSE s.offer_description END AS offer_description
FROM t FULL OUTER JOIN s ON t.job_key = s.job_key
