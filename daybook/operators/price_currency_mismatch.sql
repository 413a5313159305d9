-- Over views `valid` (valid rows with run_date), `priced` (priced rows with run_date) and the raw tables.
SELECT p.product_price_currency, v.sale_currency, count(*) AS n_rows
FROM valid v JOIN product_list p ON v.product_id = p.product_id
WHERE p.product_price_currency IS NULL OR v.sale_currency IS NULL OR p.product_price_currency <> v.sale_currency
GROUP BY 1, 2
