-- uses: staged_sale_records
WITH medians AS (
    SELECT suburb_id, m::DATE AS month_start, count(*) AS n_sales, median(price) AS median_price
    FROM generate_series(DATE '2022-05-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(m)
    JOIN staged_sale_records ON sold >= m - INTERVAL 11 MONTH AND sold < m + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT a.*, if(a.n_sales >= 3 AND b.n_sales >= 3, a.median_price / b.median_price - 1, NULL)
                AS yearly_change
FROM medians a
LEFT JOIN medians b ON a.suburb_id = b.suburb_id AND b.month_start = a.month_start - INTERVAL 1 YEAR
