-- The staged sales with their raw columns and dwelling type.
-- uses: parsed_sales, area_dimension
SELECT s.*, suburb_id, suburb_name,
       if(regexp_matches(strata_lot_number, '[^\pZ\t-\r\x85]'), 'unit', 'house') AS dwelling_type
FROM parsed_sales s JOIN area_dimension ON suburb_name_norm = name_key
WHERE is_valid AND sold >= DATE '2021-05-17'
