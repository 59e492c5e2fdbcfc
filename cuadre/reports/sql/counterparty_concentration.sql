-- uses: silver_classified
SELECT categoria, nit_tercero, row_number() OVER ranking AS place, net AS base_neta,
       net / sum(net) OVER market AS share,
       sum(net) OVER ranking / sum(net) OVER market AS cumulative_share,
       CASE WHEN 100 * (sum(net) OVER ranking - net) < 80 * sum(net) OVER market THEN 'A'
            WHEN 100 * (sum(net) OVER ranking - net) < 95 * sum(net) OVER market THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT categoria, nit_tercero, sum(base_neta) AS net
      FROM silver_classified
      WHERE categoria IN ('venta', 'compra') AND nit_tercero IS NOT NULL
      GROUP BY ALL)
WHERE net > 0
WINDOW market AS (PARTITION BY categoria),
       ranking AS (PARTITION BY categoria ORDER BY net DESC, nit_tercero)
