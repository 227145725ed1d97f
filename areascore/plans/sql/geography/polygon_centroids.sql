-- uses: area_dimension
WITH ring_rows AS (
    SELECT suburb_id, centroid_lat, centroid_lon, unnest(rings) AS ring
    FROM area_dimension JOIN suburb_boundaries ON sal_code21 = suburb_id
), edges AS (
    -- A null ring gives one null edge.
    SELECT suburb_id, ring[i].lon - centroid_lon AS x0, ring[i].lat - centroid_lat AS y0,
           ring[i % len(ring) + 1].lon - centroid_lon AS x1,
           ring[i % len(ring) + 1].lat - centroid_lat AS y1, x0 * y1 - x1 * y0 AS twice
    FROM (SELECT *, unnest(generate_series(1, coalesce(len(ring), 1))) AS i FROM ring_rows)
), shifts AS (
    SELECT suburb_id, sum(twice * (y0 + y1)) / (3 * sum(twice)) AS north,
           sum(twice * (x0 + x1)) / (3 * sum(twice)) AS east
    FROM edges
    GROUP BY suburb_id
    HAVING count(twice) = count(*) AND NOT isnan(sum(twice)) AND abs(sum(twice)) / 2 >= 1e-12
)
SELECT suburb_id, centroid_lat AS mid_lat, centroid_lon AS mid_lon,
       mid_lat + north AS true_lat, mid_lon + east AS true_lon
FROM area_dimension LEFT JOIN shifts USING (suburb_id)
