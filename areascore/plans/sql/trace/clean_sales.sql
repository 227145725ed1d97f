-- uses: parsed_sales
SELECT property_id, name_key, regexp_replace(property_post_code, '\.0$', '') AS postcode,
       sold AS contract_date, price
FROM parsed_sales
WHERE is_valid
