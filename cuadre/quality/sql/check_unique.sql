SELECT cufe_cude AS value, count(*) AS row_count
FROM export_rows
GROUP BY cufe_cude
HAVING count(cufe_cude) > 1
