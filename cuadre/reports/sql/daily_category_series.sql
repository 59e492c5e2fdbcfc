-- uses: commercial_documents
WITH every_day AS (
    SELECT unnest(generate_series(min(fecha_emision), max(fecha_emision), INTERVAL 1 DAY))::DATE
               AS fecha
    FROM commercial_documents),
daily AS (
    SELECT c.categoria, fecha, count(cufe_cude) AS documents, coalesce(sum(base_neta), 0) AS base_neta
    FROM (SELECT DISTINCT categoria FROM commercial_documents) c
    JOIN every_day ON true
    LEFT JOIN commercial_documents d ON d.categoria = c.categoria AND fecha_emision = fecha
    GROUP BY ALL)
SELECT *, isodow(fecha) >= 6 AS es_fin_de_semana,
       sum(base_neta) OVER (PARTITION BY categoria ORDER BY fecha ROWS 6 PRECEDING) AS sum_7d,
       sum(base_neta) OVER (PARTITION BY categoria ORDER BY fecha ROWS 29 PRECEDING) AS sum_30d,
       sum(base_neta) OVER (PARTITION BY categoria, last_day(fecha) ORDER BY fecha) AS month_to_date
FROM daily
