-- Dated versions of each vendor's name and address.
WITH typed AS (
    SELECT vendor_id, vendor_name, vendor_add_street, vendor_add_city, vendor_add_state, vendor_add_country, vendor_add_zip,
        CASE WHEN regexp_full_match(vendor_updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(vendor_updated_date AS DATE) END AS vendor_updated_date
    FROM vendor_dump
),
rows AS (SELECT DISTINCT * FROM typed),
dates AS (SELECT DISTINCT vendor_id, vendor_updated_date AS d FROM typed),
spans AS (SELECT vendor_id, d, lead(d) OVER (PARTITION BY vendor_id ORDER BY d NULLS LAST) AS nxt FROM dates)
SELECT r.vendor_id, r.vendor_name, r.vendor_add_street, r.vendor_add_city, r.vendor_add_state, r.vendor_add_country,
    r.vendor_add_zip, s.d AS valid_from, s.nxt AS valid_to, s.nxt IS NULL AS is_current
FROM rows r JOIN spans s ON r.vendor_id = s.vendor_id AND r.vendor_updated_date IS NOT DISTINCT FROM s.d
