-- uses: price_growth, nearest_suburbs
WITH RECURSIVE affordable AS (
    SELECT suburb_id, n_sales_12m FROM price_growth WHERE median_sale_price_12m <= 1200000
), links AS MATERIALIZED (
    SELECT unnest([suburb_id, neighbour_id]) AS a, unnest([neighbour_id, suburb_id]) AS b
    FROM nearest_suburbs
    WHERE suburb_id IN (SELECT suburb_id FROM affordable)
      AND neighbour_id IN (SELECT suburb_id FROM affordable)
), reach(suburb_id, other) AS (
    SELECT suburb_id, suburb_id FROM affordable
    UNION SELECT suburb_id, b FROM reach JOIN links ON a = other
)
SELECT suburb_id, belt_id, count(*) OVER belt AS belt_size,
       (sum(n_sales_12m) OVER belt)::BIGINT AS belt_sales_12m
FROM (SELECT suburb_id, min(other) AS belt_id FROM reach GROUP BY ALL)
JOIN affordable USING (suburb_id)
WINDOW belt AS (PARTITION BY belt_id)
