-- First-page-board skill tags: white space normalised, 1 to 39 characters, first occurrence kept.
WITH t AS (
  SELECT ingested_at, fingerprint,
         list_filter(list_transform(coalesce(list_filter(list_transform(CASE WHEN json_type(payload, '$.tech_stack') = 'ARRAY' THEN CAST(payload -> '$.tech_stack' AS JSON[]) END, lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END), lambda x: x IS NOT NULL), []),
                                    lambda x: trim(regexp_replace(x, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))),
                     lambda x: length(x) BETWEEN 1 AND 39) AS items
  FROM bronze_offers WHERE source = 'solidjobs' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT ingested_at, fingerprint, list_filter(items, lambda x, i: list_position(items, x) = i) AS tags FROM t
