-- Present cells that do not type, per drop date, column and raw text.
WITH tok(t) AS (VALUES (''), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('NA'), ('N/A'), ('n/a'), ('<NA>'), ('NULL'), ('null'), ('None'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
cells AS (
    SELECT drop_date, 'quantity_sold' AS column_name, quantity_sold AS raw_value,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL AS is_null FROM sale_drops
    UNION ALL
    SELECT drop_date, 'sale_amount', sale_amount, CASE WHEN regexp_full_match(regexp_replace(CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END, '^\s+|\s+$', '', 'g') AS DOUBLE) END IS NULL FROM sale_drops
    UNION ALL
    SELECT drop_date, 'sale_date', sale_date, CASE WHEN regexp_full_match(CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END AS TIMESTAMP) END IS NULL FROM sale_drops
)
SELECT drop_date, column_name, raw_value, count(*) AS n_lines
FROM cells
WHERE raw_value IS NOT NULL AND raw_value NOT IN (SELECT t FROM tok) AND is_null
GROUP BY drop_date, column_name, raw_value
