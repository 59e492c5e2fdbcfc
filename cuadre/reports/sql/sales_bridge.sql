-- uses: silver_classified
WITH this_year AS (
    SELECT periodo, [nit_tercero]::JSON::VARCHAR AS party, coalesce(sum(base_neta), 0) AS later
    FROM silver_classified
    WHERE categoria = 'venta'
    GROUP BY ALL),
year_before AS (
    SELECT (periodo + INTERVAL 1 YEAR)::DATE AS periodo, party, later AS earlier FROM this_year)
SELECT periodo,
       CASE WHEN earlier IS NULL THEN 'gained' WHEN later IS NULL THEN 'lost'
            ELSE ['shrunk', 'flat', 'grown'][2 + sign(later - earlier)] END AS movement,
       count(*) AS counterparties, coalesce(sum(earlier), 0) AS ventas_before,
       coalesce(sum(later), 0) AS ventas_now, ventas_now - ventas_before AS delta
FROM this_year
FULL JOIN year_before USING (periodo, party)
WHERE periodo IN (SELECT periodo FROM this_year INTERSECT SELECT periodo FROM year_before)
GROUP BY 1, 2
