-- Lines, distinct lines and repeats per drop date.
WITH per_line AS (
    SELECT drop_date, count(*) AS copies
    FROM sale_drops
    GROUP BY drop_date, sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency
)
SELECT drop_date, CAST(sum(copies) AS BIGINT) AS n_lines, count(*) AS n_distinct,
    CAST(sum(copies) - count(*) AS BIGINT) AS n_repeated
FROM per_line GROUP BY drop_date
