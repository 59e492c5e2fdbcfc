-- uses: dated_exports
WITH judged AS (
    SELECT *, bool_and(issued IS NOT NULL) OVER (PARTITION BY archivo) AS accepted FROM dated_exports),
placed AS (
    SELECT *,
           accepted AND cargado_en = max(cargado_en) OVER (PARTITION BY accepted, last_day(issued))
               AS landed
    FROM judged)
SELECT archivo, cargado_en, accepted, count(*) AS rows_read, count(*) - count(issued) AS bad_dates,
       count(*) FILTER (landed) AS rows_landed,
       count(*) FILTER (accepted AND NOT landed) AS rows_replaced,
       coalesce(sum(total::VARCHAR::DECIMAL(38, 9)) FILTER (landed), 0) AS total_landed
FROM placed
GROUP BY ALL
