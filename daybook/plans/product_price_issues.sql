-- Product rows whose price cannot price a sale.
WITH tok(t) AS (VALUES (''), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('NA'), ('N/A'), ('n/a'), ('<NA>'), ('NULL'), ('null'), ('None'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN'))
SELECT product_id, product_price,
    CASE WHEN product_price IS NULL OR product_price IN (SELECT t FROM tok) THEN 'missing'
         WHEN CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL THEN 'not a number'
         ELSE 'not whole' END AS problem
FROM product_list
WHERE product_price IS NULL OR product_price IN (SELECT t FROM tok) OR CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END <> floor(CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END)
