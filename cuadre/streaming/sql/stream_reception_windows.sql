-- uses: type_documents
SELECT date_trunc('hour', fecha_recepcion) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, grupo, count(DISTINCT cufe_cude) AS documents,
       count(DISTINCT cufe_cude) FILTER (periodo < date_trunc('month', fecha_recepcion))
           AS late_documents
FROM type_documents
WHERE fecha_recepcion IS NOT NULL
GROUP BY ALL
