-- uses: parsed_sales, sales_staging
SELECT count(*) AS n_raw, count(*) FILTER (is_valid) AS n_valid,
       min(sold) FILTER (is_valid) AS first_date, max(sold) FILTER (is_valid) AS last_date,
       (SELECT count(*) FROM sales_staging) AS n_staged,
       (SELECT count(DISTINCT suburb_id) FROM sales_staging) AS n_suburbs
FROM parsed_sales
