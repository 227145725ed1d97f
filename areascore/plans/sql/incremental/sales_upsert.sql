SELECT dealing_number, property_id, download_date_time, purchase_price, contract_date,
       nature_of_property, property_locality,
       min(download_date_time) OVER (PARTITION BY dealing_number, property_id) AS first_seen
FROM property_sales
WHERE dealing_number IS NOT NULL AND property_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY dealing_number, property_id
    ORDER BY download_date_time DESC, purchase_price DESC NULLS LAST, contract_date DESC NULLS LAST,
             nature_of_property DESC NULLS LAST, property_locality DESC NULLS LAST)
