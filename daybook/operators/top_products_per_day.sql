-- Over a view `final` of published rows with run_date.
WITH d AS (
    SELECT run_date, product_id, CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) AS day_usd FROM final GROUP BY run_date, product_id
    HAVING CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) IS NOT NULL
), r AS (
    SELECT run_date, CAST(row_number() OVER (PARTITION BY run_date ORDER BY day_usd DESC, product_id) AS INTEGER) AS rank,
        product_id, day_usd FROM d
)
SELECT * FROM r WHERE rank <= 5
