-- Outcome of every held row on the first run date (2024-03-04).
WITH resent AS (
    SELECT sale_id, count(*) AS n FROM sale_drops
    WHERE drop_date = DATE '2024-03-04' AND sale_id IS NOT NULL GROUP BY sale_id
)
SELECT h.sale_id, h.reason_invalid,
    CASE WHEN r.n > 0 THEN 'released' ELSE 'carried' END AS outcome,
    CAST(coalesce(r.n, 0) AS BIGINT) AS n_resent_lines
FROM held_sales h LEFT JOIN resent r ON h.sale_id = r.sale_id
