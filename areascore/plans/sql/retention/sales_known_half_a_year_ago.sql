-- The staged sales as known half a year ago, moved forward so that the usual windows apply.
-- uses: parsed_sales, area_dimension
SELECT s.* REPLACE (sold + INTERVAL 6 MONTH AS sold), suburb_id, suburb_name
FROM parsed_sales s JOIN area_dimension ON suburb_name_norm = name_key
WHERE is_valid AND s.sold >= DATE '2020-11-17' AND download_date_time < DATE '2025-11-17'
