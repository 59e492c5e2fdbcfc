-- uses: silver_classified
SELECT periodo, sum(payslips)::BIGINT AS documentos, count(nit_receptor) AS empleados,
       sum(paid) AS total_nomina
FROM (SELECT periodo, nit_receptor, count(*) AS payslips, sum(total) AS paid
      FROM silver_classified
      WHERE categoria = 'nomina'
      GROUP BY ALL)
GROUP BY ALL
