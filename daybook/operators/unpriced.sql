-- Over views `valid` (valid rows with run_date), `priced` (priced rows with run_date) and the raw tables.
SELECT product_id, count(*) AS n_rows, sum(quantity_sold) AS total_quantity FROM valid
WHERE NOT EXISTS (SELECT 1 FROM product_list p WHERE p.product_id = valid.product_id)
GROUP BY product_id
