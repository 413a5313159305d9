-- Rows, distinct rows and surplus per sale day of the warehouse table.
WITH per_row AS (
    SELECT CAST(sale_date AS DATE) AS sale_day, count(*) AS copies
    FROM published_sales
    GROUP BY sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency, product_name, product_price, exchange_rate, sale_amount_usd
)
SELECT sale_day, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
    CAST(sum(copies) - count(*) AS BIGINT) AS n_extra
FROM per_row GROUP BY sale_day
