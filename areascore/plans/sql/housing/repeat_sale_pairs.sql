-- uses: parsed_sales
WITH sales AS (
    SELECT property_id, sold, max(price) AS price
    FROM parsed_sales
    WHERE is_valid AND sold BETWEEN DATE '2021-05-17' AND DATE '2026-05-17'
    GROUP BY ALL
)
SELECT s.property_id, s.sold AS sold_date, s.price AS sold_price,
       b.sold AS bought_date, b.price AS bought_price, (s.sold - b.sold)::INT AS days_held,
       if(days_held >= 180, (s.price / b.price) ** (365.25 / days_held) - 1, NULL) AS annual_return
FROM sales s ASOF JOIN sales b ON s.property_id = b.property_id AND s.sold > b.sold
