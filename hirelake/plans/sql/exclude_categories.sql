-- First-page-board offers whose trimmed category is an IT category.
WITH c AS (
  SELECT ingested_at, fingerprint, regexp_replace(CASE WHEN json_type(payload, '$.category') NOT IN ('ARRAY', 'OBJECT', 'NULL') THEN payload ->> '$.category' END, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS category
  FROM bronze_offers WHERE source = 'solidjobs' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT * FROM c WHERE category IS NOT NULL AND lower(category) <> 'null' AND category NOT IN ('Rekruter', 'Sprzedaż B2B', 'Transport i Spedycja', 'Pozostali specjaliści sprzedaży', 'Marketing', 'Księgowość', 'Zarządzanie', 'Prawo i Administracja', 'Analityka i Controlling', 'Konstrukcja i projektowanie', 'Utrzymywanie ruchu', 'Pozostali specjaliści logistyki', 'Inżynieria technologiczna', 'Pozostali specjaliści HR', 'Zakupy i Zaopatrzenie', 'Inżynieria jakości', 'Grafika i animacja', 'Mechatronika', 'SEO/SEM', 'Specjalista HR', 'Doradztwo', 'Copywriter', 'Rozwój i szkolenia', 'Backoffice', 'Ubezpieczenia', 'Łańcuch Dostaw', 'Pozostali specjaliści marketingu', 'Pozostali specjaliści finansów', 'Planowanie produkcji', 'Audyt i Compliance')
