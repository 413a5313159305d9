-- Dated versions of each product's row.
WITH typed AS (
    SELECT product_id, product_name, CASE WHEN CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -2147483648 AND 2147483647 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS product_price, product_price_currency,
        CASE WHEN regexp_full_match(product_updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(product_updated_date AS DATE) END AS product_updated_date
    FROM product_list
),
rows AS (SELECT DISTINCT * FROM typed),
dates AS (SELECT DISTINCT product_id, product_updated_date AS d FROM typed),
spans AS (SELECT product_id, d, lead(d) OVER (PARTITION BY product_id ORDER BY d NULLS LAST) AS nxt FROM dates)
SELECT r.product_id, r.product_name, r.product_price, r.product_price_currency,
    s.d AS valid_from, s.nxt AS valid_to, s.nxt IS NULL AS is_current
FROM rows r JOIN spans s ON r.product_id = s.product_id AND r.product_updated_date IS NOT DISTINCT FROM s.d
