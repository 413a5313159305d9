-- Over a view `final` of published rows with run_date.
WITH t AS (SELECT vendor_id, CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) AS total_usd FROM final GROUP BY vendor_id HAVING CAST(sum(CAST(sale_amount_usd AS DECIMAL(38, 2))) AS DOUBLE) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, vendor_id) AS INTEGER) AS rank, vendor_id, total_usd,
    total_usd / (SELECT CAST(sum(CAST(total_usd AS DECIMAL(38, 2))) AS DOUBLE) FROM t) AS share
FROM t ORDER BY total_usd DESC, vendor_id LIMIT 10
