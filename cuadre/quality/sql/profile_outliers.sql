SELECT fence, (SELECT count(*) FROM export_rows WHERE total > fence) AS outliers
FROM (SELECT q[2] + 3 * (q[2] - q[1]) AS fence
      FROM (SELECT quantile_cont(total, [0.25, 0.75]) AS q
            FROM export_rows
            WHERE tipo_de_documento = 'Factura electrónica'))
