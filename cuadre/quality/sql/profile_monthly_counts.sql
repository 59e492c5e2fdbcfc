-- uses: dated_exports
SELECT strftime(issued, '%Y-%m') AS anio_mes, count(*) AS row_count
FROM dated_exports
WHERE issued IS NOT NULL
GROUP BY ALL
