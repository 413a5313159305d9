-- How each landing column spells missing values.
WITH tok(t) AS (VALUES (''), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('NA'), ('N/A'), ('n/a'), ('<NA>'), ('NULL'), ('null'), ('None'), ('#N/A'), ('#N/A N/A'), ('#NA'), ('1.#IND'), ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
cells AS (
    SELECT 'sale_id' AS column_name, sale_id AS cell FROM sale_drops
    UNION ALL SELECT 'product_id', product_id FROM sale_drops
    UNION ALL SELECT 'quantity_sold', quantity_sold FROM sale_drops
    UNION ALL SELECT 'vendor_id', vendor_id FROM sale_drops
    UNION ALL SELECT 'sale_date', sale_date FROM sale_drops
    UNION ALL SELECT 'sale_amount', sale_amount FROM sale_drops
    UNION ALL SELECT 'sale_currency', sale_currency FROM sale_drops
)
SELECT column_name, coalesce(cell, '(null)') AS token, count(*) AS n_cells
FROM cells WHERE cell IS NULL OR cell IN (SELECT t FROM tok)
GROUP BY column_name, coalesce(cell, '(null)')
