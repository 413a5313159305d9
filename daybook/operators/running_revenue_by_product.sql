-- Over a view `final` of published rows with run_date.
WITH d AS (
    SELECT product_id, run_date, coalesce(CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE), 0.0) AS day_usd FROM final GROUP BY product_id, run_date
)
SELECT product_id, run_date, day_usd,
    CAST(sum(CAST(day_usd AS DECIMAL(38, 2))) OVER (PARTITION BY product_id ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_usd
FROM d
