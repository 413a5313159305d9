-- Over a view `final` of published rows with run_date.
SELECT CAST(sale_date AS DATE) AS sale_day, count(*) AS n_rows, CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_usd
FROM final GROUP BY 1
