-- The staged sales that were delivered before the as-of date.
-- uses: parsed_sales, area_dimension
SELECT s.*, suburb_id, suburb_name
FROM parsed_sales s JOIN area_dimension ON suburb_name_norm = name_key
WHERE is_valid AND sold >= DATE '2021-05-17' AND download_date_time < DATE '2026-05-17'
