-- uses: staged_sale_records, crosswalk_scope
SELECT level, coalesce(code, 'unknown') AS region_code, year(sold)::INT AS sale_year,
       count(*) AS n_sales, count(DISTINCT suburb_id) AS n_suburbs, median(price) AS median_price,
       avg((price <= 1200000)::INT) AS share_under_budget
FROM (SELECT suburb_id, sold, price, unnest(['council', 'region', 'all']) AS level,
             unnest([lga_code::VARCHAR, gccsa_code, 'all']) AS code
      FROM staged_sale_records JOIN crosswalk_scope USING (suburb_id))
GROUP BY ALL
