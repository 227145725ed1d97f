-- uses: area_dimension, crime_records, parsed_sales, sales_staging, crime_rates
WITH keys AS (
    SELECT suburb_name_norm, list(suburb_id ORDER BY suburb_id) AS suburb_ids,
           sum((SELECT count(*) FROM sales_staging s WHERE s.suburb_id = d.suburb_id)) AS n_staged,
           sum((SELECT count(*) FROM crime_rates c WHERE c.suburb_id = d.suburb_id)) AS n_rated
    FROM area_dimension d GROUP BY suburb_name_norm
)
SELECT * FROM (
    SELECT suburb_name_norm, suburb_ids,
           (SELECT count(DISTINCT suburb) FROM crime_records WHERE name_key = suburb_name_norm)
               AS n_crime_spellings,
           n_staged::BIGINT - (SELECT count(*) FROM parsed_sales
                               WHERE is_valid AND sold >= DATE '2021-05-17'
                                 AND name_key = suburb_name_norm) AS extra_sale_rows,
           n_rated::BIGINT - len(suburb_ids) AS extra_crime_rows
    FROM keys)
WHERE len(suburb_ids) > 1 OR n_crime_spellings > 1
