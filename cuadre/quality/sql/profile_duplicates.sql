SELECT 'cufe_cude' AS key, count(*) - count(DISTINCT [cufe_cude]) AS duplicates FROM export_rows
UNION ALL
SELECT 'prefijo_folio', count(*) - count(DISTINCT [prefijo, folio]) FROM export_rows
