-- Total, successful and failed page fetches per board and UTC day.
SELECT site, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS total,
       count(*) FILTER (WHERE html <> '') AS ok, count(*) FILTER (WHERE html = '') AS failed
FROM offer_pages
GROUP BY ALL
