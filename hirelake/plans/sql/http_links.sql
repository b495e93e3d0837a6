-- Manifest elements that are strings starting with http, with their positions.
WITH valid AS (
  SELECT path, CASE WHEN json_valid(text) THEN text END AS text FROM manifest_files
), f AS (
  SELECT path, text,
         coalesce(nullif(regexp_extract(path, 'links_([^/_]+)_([0-9]{8})\.json$', 1), ''), nullif(regexp_extract(path, '(?:^|/)([^/]+)/dt=([0-9]{8})/[^/]+$', 1), '')) AS level,
         coalesce(nullif(regexp_extract(path, 'links_([^/_]+)_([0-9]{8})\.json$', 2), ''), nullif(regexp_extract(path, '(?:^|/)([^/]+)/dt=([0-9]{8})/[^/]+$', 2), '')) AS day_text,
         json_type(text) AS kind
  FROM valid
), m AS (
  SELECT path, level, CAST(try_strptime(day_text, '%Y%m%d') AS DATE) AS file_date,
         CASE WHEN kind = 'OBJECT' AND json_type(text, '$.links') = 'ARRAY'
              THEN CASE WHEN json_type(text, '$.collected_at') NOT IN ('ARRAY', 'OBJECT', 'NULL')
                        THEN text ->> '$.collected_at' END END AS collected_at,
         CASE WHEN kind = 'OBJECT' AND json_type(text, '$.links') = 'ARRAY'
              THEN list_transform(CAST(json_extract(text, '$.links') AS JSON[]), lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END)
              WHEN kind = 'ARRAY' THEN list_transform(CAST(text AS JSON[]), lambda x: CASE WHEN json_type(x) NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN x ->> '$' END) END AS links
  FROM f
), e AS (SELECT path, level, file_date, links FROM m WHERE links IS NOT NULL)
SELECT path, level, file_date, CAST(i - 1 AS INTEGER) AS position, links[i] AS link
FROM e, range(1, len(links) + 1) r(i) WHERE starts_with(links[i], 'http')
