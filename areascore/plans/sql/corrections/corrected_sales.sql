-- The staged sales when each sale counts once, by its winning record among those delivered.
-- uses: delivered_sales, area_dimension
WITH standing AS (
    SELECT * FROM delivered_sales
    QUALIFY dealing_number IS NULL OR property_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY dealing_number, property_id
        ORDER BY download_date_time DESC, purchase_price DESC NULLS LAST,
                 contract_date DESC NULLS LAST, nature_of_property DESC NULLS LAST,
                 property_locality DESC NULLS LAST, property_post_code DESC NULLS LAST,
                 primary_purpose DESC NULLS LAST)
)
SELECT s.*, suburb_id, suburb_name
FROM standing s JOIN area_dimension ON suburb_name_norm = name_key
WHERE is_valid AND sold >= DATE '2021-05-17'
