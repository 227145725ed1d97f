-- Every boundary record with its midpoint and normalised name.
SELECT *,
       (lat_min + lat_max) / 2 AS centroid_lat,
       (lon_min + lon_max) / 2 AS centroid_lon,
       sal_name21.regexp_replace('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           .lower().replace(' (nsw)', '').replace('  ', ' ') AS suburb_name_norm
FROM suburb_boundaries
