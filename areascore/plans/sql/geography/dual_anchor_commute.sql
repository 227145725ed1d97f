-- uses: area_dimension, anchors
WITH trips AS (
    SELECT suburb_id, anchor,
           1.5 * 2 * 6371.0088 * asin(sqrt(sin(radians(lat - centroid_lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(centroid_lat))
               * sin(radians(lon - centroid_lon) / 2) ** 2)) AS minutes
    FROM area_dimension, anchors
), best AS (
    SELECT suburb_id, min(minutes) FILTER (anchor = 'centre') AS minutes_centre,
           min(minutes) FILTER (anchor = 'west') AS minutes_west,
           first(anchor ORDER BY round(minutes, 9), anchor) AS best_anchor,
           min(minutes) AS best_minutes, -best_minutes AS x
    FROM trips GROUP BY suburb_id
)
SELECT * EXCLUDE (x, lo, hi),
       CASE WHEN lo = hi THEN 50 WHEN x < lo THEN 0 WHEN x > hi THEN 100
            ELSE 100 * (x - lo) / (hi - lo) END AS commute_norm
FROM (SELECT *, quantile_cont(x, 0.01) OVER () AS lo, quantile_cont(x, 0.99) OVER () AS hi
      FROM best)
