-- uses: typed_rows
SELECT coalesce(strftime(periodo, '%Y-%m'), 'all') AS scope,
       count(*) FILTER (NOT in_bronze) AS landing_count,
       count(*) FILTER (in_bronze) AS bronze_count,
       round(coalesce(sum(total) FILTER (NOT in_bronze), 0), 2)::DECIMAL(38, 9) AS landing_total,
       round(coalesce(sum(total) FILTER (in_bronze), 0), 2)::DECIMAL(38, 9) AS bronze_total,
       bronze_total - landing_total AS difference,
       landing_count = bronze_count AND abs(difference) <= 0.01 AS passed
FROM typed_rows
GROUP BY ROLLUP (periodo)
