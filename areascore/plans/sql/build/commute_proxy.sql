-- uses: area_dimension, anchors
SELECT suburb_id, suburb_name, centroid_lat, centroid_lon,
       2 * 6371.0088 * asin(sqrt(sin(radians(lat - centroid_lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(centroid_lat))
           * sin(radians(lon - centroid_lon) / 2) ** 2)) AS distance_km,
       distance_km * 1.5 AS commute_minutes_cbd
FROM area_dimension JOIN anchors ON anchor = 'centre'
