-- uses: usable_stops, anchors, nearest_transit_stop
WITH RECURSIVE calls AS (
    SELECT trip_id, stop_sequence, stop_id,
           [if(regexp_full_match(t, '\d?\d:[0-5]\d:[0-5]\d'),
               t[:-7]::INT * 3600 + t[-5:-4]::INT * 60 + t[-2:]::INT, NULL)
            FOR t IN [arrival_time, departure_time]] AS seconds
    FROM transit_stop_times
), rides AS (
    SELECT a.stop_id AS origin, a.seconds[2] AS departs, b.stop_id, b.seconds[1] AS arrives
    FROM calls a JOIN calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
    WHERE departs IS NOT NULL
), targets AS (
    SELECT anchor, stop_id, 32400 AS deadline
    FROM usable_stops JOIN anchors
      ON 1 >= 2 * 6371.0088 * asin(sqrt(sin(radians(stop_lat - lat) / 2) ** 2
              + cos(radians(stop_lat)) * cos(radians(lat)) * sin(radians(stop_lon - lon) / 2) ** 2))
), in_time(anchor, stop_id, latest) AS (
    SELECT * FROM targets
    UNION SELECT anchor, origin, departs
          FROM in_time JOIN rides USING (stop_id) WHERE arrives <= latest
)
SELECT suburb_id, anchor, stop_id, coalesce(deadline, latest) AS leave_seconds,
       walk_minutes + (32400 - leave_seconds) / 60 AS commute_minutes
FROM (SELECT * FROM nearest_transit_stop, anchors)
LEFT JOIN targets USING (anchor, stop_id)
LEFT JOIN (SELECT anchor, stop_id, max(latest) AS latest FROM in_time GROUP BY ALL)
    USING (anchor, stop_id)
