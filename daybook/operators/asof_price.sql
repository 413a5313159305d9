-- Over a view `valid` (valid rows with run_date) and a view `history` (product_price_history rows).
SELECT v.run_date, v.sale_id, v.product_id, v.quantity_sold, v.vendor_id, v.sale_date,
    CAST(h.product_price AS DOUBLE) * v.quantity_sold AS sale_amount, v.sale_currency, h.product_price
FROM valid v
LEFT JOIN history h
    ON v.product_id = h.product_id
    AND h.valid_from <= CAST(v.sale_date AS DATE)
    AND (h.valid_to IS NULL OR CAST(v.sale_date AS DATE) < h.valid_to)
