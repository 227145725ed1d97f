-- uses: staged_sale_records
WITH figures AS (
    SELECT suburb_id, dwelling_type,
           median(price) FILTER (sold >= DATE '2025-05-17') AS median_sale_price_12m,
           count(*) FILTER (sold >= DATE '2025-05-17') AS n_sales_12m,
           if(n_sales_12m >= 3 AND count(*) FILTER (sold <= DATE '2022-05-17') >= 3,
              (median_sale_price_12m / median(price) FILTER (sold <= DATE '2022-05-17')) ** 0.2 - 1,
              NULL) AS price_5yr_cagr
    FROM staged_sale_records
    GROUP BY suburb_id, dwelling_type
    HAVING n_sales_12m > 0
), bounded AS (
    SELECT *, n_sales_12m / sum(n_sales_12m) OVER (PARTITION BY suburb_id) AS sales_share,
           (1200000 - median_sale_price_12m) / median_sale_price_12m AS x,
           quantile_cont(x, 0.01) OVER (PARTITION BY dwelling_type) AS lo,
           quantile_cont(x, 0.99) OVER (PARTITION BY dwelling_type) AS hi
    FROM figures
)
SELECT * EXCLUDE (x, lo, hi), x AS affordability_raw,
       CASE WHEN lo = hi THEN 50 WHEN x < lo THEN 0 WHEN x > hi THEN 100
            ELSE 100 * (x - lo) / (hi - lo) END AS affordability_norm
FROM bounded
