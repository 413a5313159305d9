-- Over a view `final` of published rows with run_date.
SELECT run_date, sale_currency, count(*) AS n_rows, sum(quantity_sold) AS total_quantity,
    CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_usd
FROM final GROUP BY run_date, sale_currency
