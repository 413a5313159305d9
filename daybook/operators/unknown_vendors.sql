-- Over views `valid` (valid rows with run_date), `priced` (priced rows with run_date) and the raw tables.
SELECT vendor_id, count(*) AS n_rows FROM valid
WHERE NOT EXISTS (SELECT 1 FROM vendor_dump v WHERE v.vendor_id = valid.vendor_id)
GROUP BY vendor_id
