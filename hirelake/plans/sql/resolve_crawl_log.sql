-- Per URL and UTC day, the first attempt that counts as a success (404 counts).
WITH groups AS (
  SELECT url, CAST(timezone('UTC', attempted_at) AS DATE) AS crawl_date, count(*) AS attempts
  FROM crawl_attempts GROUP BY ALL
), ok AS (
  SELECT url, CAST(timezone('UTC', attempted_at) AS DATE) AS crawl_date, status, coalesce(body, '') AS body,
         row_number() OVER (PARTITION BY url, CAST(timezone('UTC', attempted_at) AS DATE)
                            ORDER BY attempt, attempted_at, coalesce(body, '')) AS rn
  FROM crawl_attempts
  WHERE attempt <= 5 AND status IS NOT NULL AND status NOT IN (403, 429) AND status < 500
)
SELECT g.url, g.crawl_date, o.status, coalesce(o.body, '') AS body, g.attempts
FROM groups g LEFT JOIN ok o ON o.url = g.url AND o.crawl_date = g.crawl_date AND o.rn = 1
