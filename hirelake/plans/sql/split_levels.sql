-- Second-page-board levels as lists of lower-case names.
SELECT ingested_at, fingerprint,
       CASE WHEN json_type(payload, '$.level') = 'VARCHAR'
            THEN list_transform(string_split(lower(payload ->> '$.level'), '/'), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
            WHEN json_type(payload, '$.level') = 'ARRAY'
            THEN list_transform(list_filter(list_transform(CASE WHEN json_type(payload, '$.level') = 'ARRAY' THEN CAST(payload -> '$.level' AS JSON[]) END, lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END), lambda x: x IS NOT NULL), lambda x: regexp_replace(lower(x), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS levels
FROM bronze_offers WHERE source = 'theprotocol' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
