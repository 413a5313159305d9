-- Valid rows and new hold set of the first run date (2024-03-04), from the held rows.
WITH tok(t) AS (VALUES (''), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('NA'), ('N/A'), ('n/a'), ('<NA>'), ('NULL'), ('null'), ('None'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
landing AS (
    SELECT
        CASE WHEN sale_id IN (SELECT t FROM tok) THEN NULL ELSE sale_id END AS sale_id,
        CASE WHEN product_id IN (SELECT t FROM tok) THEN NULL ELSE product_id END AS product_id,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity_sold,
        CASE WHEN vendor_id IN (SELECT t FROM tok) THEN NULL ELSE vendor_id END AS vendor_id,
        CASE WHEN regexp_full_match(CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END AS TIMESTAMP) END AS sale_date,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sale_amount,
        CASE WHEN sale_currency IN (SELECT t FROM tok) THEN NULL ELSE sale_currency END AS sale_currency
    FROM sale_drops
    WHERE drop_date = DATE '2024-03-04'
),
hold AS (
    SELECT
        CASE WHEN sale_id IN (SELECT t FROM tok) THEN NULL ELSE sale_id END AS sale_id,
        CASE WHEN product_id IN (SELECT t FROM tok) THEN NULL ELSE product_id END AS product_id,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity_sold,
        CASE WHEN vendor_id IN (SELECT t FROM tok) THEN NULL ELSE vendor_id END AS vendor_id,
        CASE WHEN regexp_full_match(CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END AS TIMESTAMP) END AS sale_date,
        CASE WHEN regexp_full_match(regexp_replace(CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sale_amount,
        CASE WHEN sale_currency IN (SELECT t FROM tok) THEN NULL ELSE sale_currency END AS sale_currency,
        reason_invalid
    FROM held_sales
),
combined AS (
    SELECT l.sale_id, l.product_id,
        coalesce(l.quantity_sold, h.quantity_sold) AS quantity_sold,
        coalesce(l.vendor_id, h.vendor_id) AS vendor_id,
        l.sale_date, l.sale_amount, l.sale_currency
    FROM landing l LEFT JOIN hold h ON l.sale_id = h.sale_id
),
valid AS (
    SELECT * FROM combined WHERE quantity_sold IS NOT NULL AND vendor_id IS NOT NULL
),
rejected AS (
    SELECT *, CASE WHEN quantity_sold IS NULL THEN 'Quantity Sold Missing' ELSE 'Vendor ID Missing' END AS reason_invalid
    FROM combined WHERE quantity_sold IS NULL OR vendor_id IS NULL
),
carried AS (
    SELECT * FROM hold h WHERE NOT EXISTS (SELECT 1 FROM landing l WHERE l.sale_id = h.sale_id)
),
new_hold AS (
    SELECT DISTINCT * FROM (SELECT * FROM rejected UNION ALL SELECT * FROM carried)
)
SELECT 'valid' AS status, *, CAST(NULL AS VARCHAR) AS reason_invalid FROM valid
UNION ALL
SELECT 'held' AS status, * FROM new_hold
