-- uses: area_dimension, price_growth, nearest_suburbs
WITH RECURSIVE filled(suburb_id, growth, fill_round, n_sources) USING KEY (suburb_id) AS (
    SELECT suburb_id, price_5yr_cagr, 0, 0 FROM price_growth WHERE price_5yr_cagr IS NOT NULL
    UNION ALL
    SELECT n.suburb_id, avg(f.growth), max(f.fill_round) + 1, count(*)::INT
    FROM nearest_suburbs n JOIN recurring.filled f ON f.suburb_id = n.neighbour_id
    WHERE n.suburb_id NOT IN (SELECT suburb_id FROM recurring.filled)
    GROUP BY n.suburb_id
)
SELECT suburb_id, growth, fill_round, n_sources
FROM area_dimension LEFT JOIN filled USING (suburb_id)
