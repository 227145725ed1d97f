-- uses: parsed_sales
SELECT DISTINCT dealing_number, property_id, sold AS contract_date, price
FROM parsed_sales
WHERE is_valid AND dealing_number IS NOT NULL AND property_id IS NOT NULL
