-- Over a view `final` of published rows with run_date.
WITH t AS (SELECT product_id, CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_usd FROM final GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, product_id) AS INTEGER) AS rank, product_id, total_usd
FROM t WHERE total_usd IS NOT NULL ORDER BY total_usd DESC, product_id LIMIT 10
