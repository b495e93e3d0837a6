-- Distinct offers and median minimum salary per skill, board, contract type and unit.
WITH s AS (SELECT DISTINCT job_key, source_name, unnest(tech_stack) AS skill, contracts FROM silver_jobs),
p AS (SELECT job_key, source_name, skill, unnest(contracts) AS c FROM s)
SELECT skill, source_name, c.type AS contract_type, c.unit AS unit, count(DISTINCT job_key) AS offers,
       quantile_cont(CAST(c.salary_min AS DOUBLE), 0.5) AS median_min
FROM p GROUP BY ALL
