-- The stops that have valid coordinates and are served.
SELECT stop_id, stop_lat, stop_lon, count(DISTINCT trip_id) AS n_trips
FROM transit_stops JOIN transit_stop_times USING (stop_id)
WHERE stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180
GROUP BY ALL
