-- Over a view `final` of published rows with run_date.
SELECT run_date, CAST(sale_date AS DATE) AS sale_day, count(*) AS n_rows, CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_usd
FROM final WHERE sale_date IS NOT NULL AND CAST(sale_date AS DATE) < run_date - 1
GROUP BY 1, 2
