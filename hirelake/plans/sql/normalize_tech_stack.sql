-- First-page-board tech stacks as lists of trimmed, non-blank items.
SELECT ingested_at, fingerprint, coalesce(CASE WHEN json_type(payload, '$.tech_stack') = 'ARRAY' THEN list_filter(list_transform(list_filter(list_transform(CASE WHEN json_type(payload, '$.tech_stack') = 'ARRAY' THEN CAST(payload -> '$.tech_stack' AS JSON[]) END, lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END), lambda x: x IS NOT NULL), lambda x: regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), lambda x: x <> '') WHEN json_type(payload, '$.tech_stack') = 'VARCHAR' THEN list_filter(regexp_split_to_array(replace(payload ->> '$.tech_stack', ',', ' '), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '') END, []) AS tech_stack
FROM bronze_offers WHERE source = 'solidjobs' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
