-- uses: staged_sale_records
SELECT suburb_id, date_trunc('month', sold)::DATE AS month_start, count(*) AS n_sales,
       count(*) FILTER (price <= 1200000) AS n_under_budget, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM staged_sale_records
GROUP BY ALL
