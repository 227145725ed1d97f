-- The records of all deliveries.
-- uses: parsed_sales
SELECT * FROM parsed_sales
