-- uses: dated_exports
SELECT min(issued) AS first_date, max(issued) AS last_date,
       count(*) FILTER (issued IS NULL) AS bad_dates
FROM dated_exports
