-- Over a view `final` of published rows with run_date.
SELECT CAST(date_trunc('week', run_date) AS DATE) AS week_start, sale_currency, count(*) AS n_rows,
    CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_usd
FROM final GROUP BY ROLLUP (CAST(date_trunc('week', run_date) AS DATE), sale_currency)
