-- uses: sales_invoices
WITH aged AS (
    SELECT *, min(periodo) OVER (PARTITION BY nit) AS cohort,
           date_diff('month', cohort, periodo) AS months_since
    FROM sales_invoices),
grid AS (
    SELECT cohort, count(DISTINCT nit) AS cohort_size,
           unnest(range(date_diff('month', cohort, (SELECT max(periodo) FROM aged)) + 1))::INT
               AS months_since
    FROM aged
    GROUP BY cohort)
SELECT *, buyers / cohort_size AS retention,
       sum(invoiced) OVER (PARTITION BY cohort ORDER BY months_since) AS invoiced_to_date
FROM (SELECT grid.*, count(DISTINCT nit) AS buyers, coalesce(sum(base_neta), 0) AS invoiced
      FROM grid
      LEFT JOIN aged USING (cohort, months_since)
      GROUP BY ALL)
