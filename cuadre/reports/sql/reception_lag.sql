-- uses: silver_documents
SELECT periodo, grupo, count(*) AS documents, count(*) - count(waited) AS no_reception,
       count(*) FILTER (waited < 0) AS before_issue,
       count(*) FILTER (fecha_recepcion::DATE > last_day(fecha_emision)) AS after_month,
       quantile_cont(waited, 0.5) AS median_days, quantile_cont(waited, 0.95) AS p95_days,
       max(waited)::INT AS max_days
FROM (SELECT *, fecha_recepcion::DATE - fecha_emision AS waited FROM silver_documents)
GROUP BY periodo, grupo
