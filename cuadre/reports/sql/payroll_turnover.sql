-- uses: silver_classified
WITH staff AS (
    SELECT periodo, list(nit_receptor) AS paid, count(*) FILTER (periodo = first_month) AS joined,
           median(pay::DOUBLE) AS median_pay
    FROM (SELECT periodo, nit_receptor, coalesce(sum(total), 0) AS pay,
                 min(periodo) OVER (PARTITION BY nit_receptor) AS first_month
          FROM silver_classified
          WHERE categoria = 'nomina' AND nit_receptor <> sha256('test-salt|nan')[:16]
          GROUP BY periodo, nit_receptor)
    GROUP BY periodo)
SELECT periodo, len(paid) AS employees, joined,
       len(paid) - len(list_intersect(paid, paid_before)) - joined AS returned,
       len(paid_before) - len(list_intersect(paid, paid_before)) AS departed, median_pay
FROM (SELECT *, lag(paid, 1, []) OVER (ORDER BY periodo) AS paid_before FROM staff)
