-- The current row of each product, typed.
WITH typed AS (
    SELECT product_id, product_name, CASE WHEN CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END = floor(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AND CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END BETWEEN -2147483648 AND 2147483647 THEN CAST(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS INTEGER) END AS product_price, product_price_currency,
        CASE WHEN regexp_full_match(product_updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(product_updated_date AS DATE) END AS product_updated_date
    FROM product_list
)
SELECT DISTINCT t.* FROM typed t
WHERE t.product_updated_date IS NOT DISTINCT FROM (SELECT max(product_updated_date) FROM typed m WHERE m.product_id = t.product_id)
