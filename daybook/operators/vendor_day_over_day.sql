-- Over a view `final` of published rows with run_date.
WITH d AS (
    SELECT vendor_id, run_date, coalesce(CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE), 0.0) AS day_usd FROM final GROUP BY vendor_id, run_date
)
SELECT vendor_id, run_date, day_usd,
    lag(run_date) OVER (PARTITION BY vendor_id ORDER BY run_date) AS prev_date,
    lag(day_usd) OVER (PARTITION BY vendor_id ORDER BY run_date) AS prev_usd,
    day_usd - lag(day_usd) OVER (PARTITION BY vendor_id ORDER BY run_date) AS change_usd
FROM d
