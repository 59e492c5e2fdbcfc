-- uses: balance_entries
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY periodo, categoria), 0) AS share
FROM (SELECT periodo, categoria, estado, divisa, count(*) AS documents,
             count(*) - count(amount) AS null_amounts, coalesce(sum(amount), 0) AS amount
      FROM balance_entries
      GROUP BY ALL)
