-- Held sale ids, as stored, with more than one row.
SELECT sale_id, count(*) AS n_rows
FROM held_sales
WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING count(*) > 1
