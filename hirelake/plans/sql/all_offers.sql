-- Every silver row with seniority harmonised across boards.
SELECT job_key, ingested_at, source_name, category, title, company, city,
       CASE lower(regexp_replace(seniority, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
           WHEN 'intern' THEN 'junior' WHEN 'internship' THEN 'junior' WHEN 'trainee' THEN 'junior'
           WHEN 'praktykant' THEN 'junior' WHEN 'stażysta' THEN 'junior' WHEN 'junior' THEN 'junior'
           WHEN 'jr' THEN 'junior' WHEN 'regular' THEN 'mid' WHEN 'mid' THEN 'mid' WHEN 'middle' THEN 'mid'
           WHEN 'mid-level' THEN 'mid' WHEN 'senior' THEN 'senior' WHEN 'sr' THEN 'senior'
           WHEN 'lead' THEN 'lead' WHEN 'tech lead' THEN 'lead' WHEN 'principal' THEN 'lead' WHEN 'staff' THEN 'lead'
           WHEN 'c_level' THEN 'c_level' WHEN 'c-level' THEN 'c_level' WHEN 'cto' THEN 'c_level'
           WHEN 'ceo' THEN 'c_level' WHEN 'vp' THEN 'c_level' WHEN 'head' THEN 'c_level'
           ELSE 'other' END AS seniority,
       workplace, contracts, tech_stack, original_url, must_have, responsibilities, offer_description
FROM silver_jobs
