-- Over a view `final` of published rows with run_date.
WITH p AS (
    SELECT product_id, vendor_id, count(*) AS n_rows, sum(quantity_sold) AS total_quantity, CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_usd
    FROM final GROUP BY product_id, vendor_id
)
SELECT *, CAST(rank() OVER (PARTITION BY product_id ORDER BY total_usd DESC NULLS LAST) AS INTEGER) AS vendor_rank FROM p
