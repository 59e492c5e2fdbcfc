-- uses: sales_invoices
WITH every_month AS (
    SELECT unnest(generate_series(min(periodo), (SELECT max(periodo) FROM silver_documents),
                                  INTERVAL 1 MONTH))::DATE AS periodo
    FROM sales_invoices),
states AS (
    SELECT m.periodo, date_diff('month', max(i.periodo), m.periodo) AS idle,
           lag(idle) OVER (PARTITION BY nit ORDER BY m.periodo) AS idle_before
    FROM every_month m
    JOIN sales_invoices i ON i.periodo <= m.periodo
    GROUP BY m.periodo, nit)
SELECT periodo, count(*) FILTER (idle = 0) AS buying, count(*) FILTER (idle < 3) AS active,
       count(*) FILTER (idle >= 3) AS inactive,
       count(*) FILTER (idle_before IS NULL) AS new_customers,
       count(*) FILTER (idle_before >= 3 AND idle < 3) AS reactivated,
       count(*) FILTER (idle_before < 3 AND idle >= 3) AS lapsed
FROM states
GROUP BY periodo
