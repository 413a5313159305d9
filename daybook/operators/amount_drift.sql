-- Over views `valid` (valid rows with run_date), `priced` (priced rows with run_date) and the raw tables.
WITH pairs AS (
    SELECT v.sale_currency, v.sale_amount AS incoming, CAST(CASE WHEN CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -2147483648 AND 2147483647 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS DOUBLE) * v.quantity_sold AS computed
    FROM valid v JOIN product_list p ON v.product_id = p.product_id
    WHERE v.sale_amount IS NOT NULL
)
SELECT sale_currency, count(*) AS n_rows, count(*) FILTER (WHERE abs(incoming - computed) > 0.005) AS n_differ,
    sum(incoming) AS incoming_total, sum(computed) AS computed_total
FROM pairs WHERE computed IS NOT NULL GROUP BY sale_currency
