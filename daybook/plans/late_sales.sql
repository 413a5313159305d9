-- Lines sold more than a week before their drop, per drop date and lag.
WITH tok(t) AS (VALUES (''), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('NA'), ('N/A'), ('n/a'), ('<NA>'), ('NULL'), ('null'), ('None'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
typed AS (
    SELECT drop_date,
        CASE WHEN sale_id IN (SELECT t FROM tok) THEN NULL ELSE sale_id END AS sale_id,
        CASE WHEN product_id IN (SELECT t FROM tok) THEN NULL ELSE product_id END AS product_id,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity_sold,
        CASE WHEN vendor_id IN (SELECT t FROM tok) THEN NULL ELSE vendor_id END AS vendor_id,
        CASE WHEN regexp_full_match(CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END AS TIMESTAMP) END AS sale_date,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sale_amount,
        CASE WHEN sale_currency IN (SELECT t FROM tok) THEN NULL ELSE sale_currency END AS sale_currency
    FROM sale_drops
)
SELECT drop_date, CAST(drop_date - CAST(sale_date AS DATE) AS INTEGER) AS lag_days, count(*) AS n_lines
FROM typed
WHERE sale_date IS NOT NULL AND drop_date - CAST(sale_date AS DATE) > 7
GROUP BY 1, 2
