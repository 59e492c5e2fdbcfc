-- uses: customer_recency
SELECT * FROM customer_recency
