-- uses: parsed_sales
SELECT dealing_number, count(DISTINCT property_id) AS n_properties, count(*) AS n_rows,
       count(DISTINCT price) AS n_prices, min(sold) AS contract_date, max(price) AS total_price,
       total_price / n_properties AS price_per_property
FROM parsed_sales
WHERE is_valid AND dealing_number IS NOT NULL AND property_id IS NOT NULL
GROUP BY dealing_number
HAVING n_properties >= 2
