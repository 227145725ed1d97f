-- uses: area_dimension
SELECT suburb_id,
       row_number() OVER (PARTITION BY suburb_id ORDER BY round(distance_km, 9), neighbour_id)::INT
           AS position,
       neighbour_id, distance_km
FROM (SELECT a.suburb_id, b.suburb_id AS neighbour_id,
             2 * 6371.0088 * asin(sqrt(sin(radians(a.centroid_lat - b.centroid_lat) / 2) ** 2
                 + cos(radians(a.centroid_lat)) * cos(radians(b.centroid_lat))
                 * sin(radians(a.centroid_lon - b.centroid_lon) / 2) ** 2)) AS distance_km
      FROM area_dimension a JOIN area_dimension b ON a.suburb_id <> b.suburb_id)
QUALIFY position <= 5
