-- Warehouse rows whose amounts disagree with their own price, quantity and rate.
WITH checked AS (
    SELECT sale_id, sale_amount, sale_amount_usd,
        abs(sale_amount - CAST(product_price AS DOUBLE) * quantity_sold)
            > 1e-9 * abs(CAST(product_price AS DOUBLE) * quantity_sold) AS amount_bad,
        abs(sale_amount_usd - CASE WHEN exchange_rate <> 0 THEN
            round(CAST(CAST(sale_amount / exchange_rate AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE END) > 0.005 AS usd_bad
    FROM published_sales
)
SELECT sale_id, sale_amount, sale_amount_usd,
    CASE WHEN coalesce(amount_bad, false) THEN 'amount' ELSE 'usd' END AS problem
FROM checked WHERE coalesce(amount_bad, false) OR coalesce(usd_bad, false)
