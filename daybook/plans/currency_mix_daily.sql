-- Share of landing lines per currency text on each drop date.
WITH tok(t) AS (VALUES (''), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('NA'), ('N/A'), ('n/a'), ('<NA>'), ('NULL'), ('null'), ('None'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
norm AS (
    SELECT drop_date,
        CASE WHEN sale_id IN (SELECT t FROM tok) THEN NULL ELSE sale_id END AS sale_id, CASE WHEN product_id IN (SELECT t FROM tok) THEN NULL ELSE product_id END AS product_id, CASE WHEN quantity_sold IN (SELECT t FROM tok) THEN NULL ELSE quantity_sold END AS quantity_sold,
        CASE WHEN vendor_id IN (SELECT t FROM tok) THEN NULL ELSE vendor_id END AS vendor_id, CASE WHEN sale_date IN (SELECT t FROM tok) THEN NULL ELSE sale_date END AS sale_date, CASE WHEN sale_amount IN (SELECT t FROM tok) THEN NULL ELSE sale_amount END AS sale_amount,
        CASE WHEN sale_currency IN (SELECT t FROM tok) THEN NULL ELSE sale_currency END AS sale_currency
    FROM sale_drops
)
SELECT drop_date, sale_currency, count(*) AS n_lines,
    count(*) / sum(count(*)) OVER (PARTITION BY drop_date) AS share
FROM norm GROUP BY drop_date, sale_currency
