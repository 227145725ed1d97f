-- uses: staged_sale_records
SELECT suburb_id, suburb_name, property_locality AS vg_locality,
       regexp_replace(property_post_code, '\.0$', '') AS postcode,
       sold::TIMESTAMP AS contract_date, price, primary_purpose AS purpose
FROM staged_sale_records
