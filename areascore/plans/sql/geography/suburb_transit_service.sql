-- uses: area_dimension, usable_stops
WITH shapes AS (
    SELECT suburb_id, rings,
           len(rings) > 0 AND list_count(rings) = len(rings)
               AND [] = [1 FOR p IN flatten(rings) IF coalesce(isnan(p.lon + p.lat), true)] AS whole
    FROM area_dimension JOIN suburb_boundaries ON sal_code21 = suburb_id
), edges AS (
    SELECT suburb_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM (SELECT suburb_id, unnest(rings) AS ring FROM shapes WHERE whole)
    WHERE len(ring) >= 3
), inside AS (
    SELECT suburb_id, stop_id
    FROM (SELECT *, stop_lon - a.lon AS x, stop_lat - a.lat AS y,
                 b.lon - a.lon AS dx, b.lat - a.lat AS dy,
                 least(greatest((x * dx + y * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS t
          FROM edges, usable_stops)
    GROUP BY suburb_id, stop_id
    HAVING count_if((a.lat > stop_lat) <> (b.lat > stop_lat) AND x < y * dx / dy) % 2 = 1
        OR min((x - t * dx) ** 2 + (y - t * dy) ** 2) <= 1e-24
)
SELECT suburb_id,
       if(whole, count(DISTINCT stop_id), NULL) AS n_stops,
       if(whole, count(DISTINCT trip_id), NULL) AS n_trips,
       if(whole, count(DISTINCT trip_id) FILTER (
           regexp_full_match(departure_time, '0?[78]:[0-5]\d:[0-5]\d|0?9:00:00')), NULL)
           AS n_morning_trips
FROM shapes LEFT JOIN inside USING (suburb_id) LEFT JOIN transit_stop_times USING (stop_id)
GROUP BY suburb_id, whole
