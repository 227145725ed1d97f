-- uses: staged_sale_records
SELECT suburb_id,
       median(price) FILTER (sold >= DATE '2025-05-17') AS median_sale_price_12m,
       count(*) FILTER (sold >= DATE '2025-05-17') AS n_sales_12m,
       nullif(count(*) FILTER (sold <= DATE '2022-05-17'), 0) AS n_sales_5yr_ago,
       if(n_sales_12m >= 3 AND n_sales_5yr_ago >= 3,
          (median_sale_price_12m / median(price) FILTER (sold <= DATE '2022-05-17')) ** 0.2 - 1,
          NULL) AS price_5yr_cagr
FROM staged_sale_records
GROUP BY suburb_id
HAVING n_sales_12m > 0
