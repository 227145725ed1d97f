-- uses: staged_sale_records
WITH recent AS (
    SELECT * FROM staged_sale_records WHERE sold >= DATE '2025-05-17'
), comparables AS (
    SELECT d.suburb_id, d.dwelling_type, d.sold,
           list(c.price ORDER BY c.sold DESC, c.price DESC)[:5] AS prices
    FROM (SELECT DISTINCT suburb_id, dwelling_type, sold FROM recent) d
    JOIN staged_sale_records c USING (suburb_id, dwelling_type)
    WHERE d.sold - c.sold BETWEEN 1 AND 365
    GROUP BY ALL
)
SELECT suburb_id, property_id, dwelling_type, sold AS contract_date, price,
       coalesce(len(prices), 0)::INT AS n_comparables, list_median(prices) AS comparable_price,
       price / comparable_price - 1 AS premium
FROM recent LEFT JOIN comparables USING (suburb_id, dwelling_type, sold)
