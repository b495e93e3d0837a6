-- Offers on more than one board, matched by normalised title, company and city.
WITH k AS (
  SELECT lower(trim(regexp_replace(title, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS title_key,
         lower(trim(regexp_replace(company, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS company_key,
         lower(trim(regexp_replace(city, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) AS city_key, source_name, job_key
  FROM silver_jobs
)
SELECT title_key, company_key, city_key, list_sort(list_distinct(list(source_name))) AS sources, count(*) AS offers,
       list_sort(list_distinct(list(job_key))) AS job_keys
FROM k WHERE title_key <> '' AND company_key <> '' AND city_key <> ''
GROUP BY ALL HAVING count(DISTINCT source_name) >= 2
