-- Over views `valid` (valid rows with run_date), `priced` (priced rows with run_date) and the raw tables.
WITH rates AS (SELECT currency_code, CASE WHEN regexp_full_match(regexp_replace(exchange_rate, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(exchange_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate FROM usd_rates)
SELECT sale_currency, 'no rate' AS cause, count(*) AS n_rows, sum(sale_amount) AS total_amount FROM priced
WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.currency_code = priced.sale_currency)
GROUP BY sale_currency
UNION ALL
SELECT p.sale_currency, 'unusable rate', count(*), sum(p.sale_amount)
FROM priced p JOIN rates r ON p.sale_currency = r.currency_code
WHERE r.rate IS NULL OR r.rate = 0
GROUP BY p.sale_currency
