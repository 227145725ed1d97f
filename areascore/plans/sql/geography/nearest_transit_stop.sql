-- uses: area_dimension, usable_stops
SELECT suburb_id, stop_id,
       2 * 6371.0088 * asin(sqrt(sin(radians(stop_lat - centroid_lat) / 2) ** 2
           + cos(radians(stop_lat)) * cos(radians(centroid_lat))
           * sin(radians(stop_lon - centroid_lon) / 2) ** 2)) AS distance_km,
       12 * distance_km AS walk_minutes, n_trips
FROM area_dimension LEFT JOIN usable_stops ON true
QUALIFY row_number() OVER (PARTITION BY suburb_id ORDER BY round(distance_km, 9), stop_id) = 1
