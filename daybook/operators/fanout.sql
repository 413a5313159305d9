-- Over a view `final` of published rows with run_date.
SELECT run_date, sale_id, count(*) AS n_rows FROM final WHERE sale_id IS NOT NULL
GROUP BY run_date, sale_id HAVING count(*) > 1
