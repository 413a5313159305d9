-- The current row of each vendor, zips as text.
WITH typed AS (
    SELECT vendor_id, vendor_name, vendor_add_street, vendor_add_city, vendor_add_state, vendor_add_country, vendor_add_zip,
        CASE WHEN regexp_full_match(vendor_updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(vendor_updated_date AS DATE) END AS vendor_updated_date
    FROM vendor_dump
)
SELECT DISTINCT t.* FROM typed t
WHERE t.vendor_updated_date IS NOT DISTINCT FROM (SELECT max(vendor_updated_date) FROM typed m WHERE m.vendor_id = t.vendor_id)
