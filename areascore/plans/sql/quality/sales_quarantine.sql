-- uses: parsed_sales, area_dimension
SELECT * FROM (
    SELECT property_id, dealing_number, download_date_time, property_locality, contract_date,
           purchase_price, nature_of_property,
           CASE WHEN nature_of_property IS DISTINCT FROM 'R' THEN 'not_residential'
                WHEN amount IS NULL THEN 'bad_price'
                WHEN amount <= 1000 THEN 'low_price'
                WHEN sold IS NULL THEN 'bad_date'
                WHEN name_key NOT IN (SELECT suburb_name_norm FROM area_dimension) THEN 'no_suburb'
                WHEN sold < DATE '2021-05-17' THEN 'too_old' END AS reason
    FROM parsed_sales)
WHERE reason IS NOT NULL
