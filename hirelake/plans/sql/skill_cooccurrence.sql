-- Offers asking for both skills of each unordered pair of distinct skills.
WITH s AS (
  SELECT DISTINCT job_key, unnest(tech_stack) AS skill FROM silver_jobs
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS offers
FROM s a JOIN s b ON a.job_key = b.job_key AND a.skill < b.skill
GROUP BY ALL
