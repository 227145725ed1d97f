-- The dimension by official region.
-- uses: named_boundaries
-- variant: official = crosswalk_scope()
SELECT sal_code21 AS suburb_id, sal_name21 AS suburb_name, suburb_name_norm,
       centroid_lat, centroid_lon, areasqkm21 AS area_sqkm
FROM named_boundaries
WHERE sal_code21 IN (SELECT suburb_id FROM official WHERE gccsa_code = '1GMET')
  AND NOT isnan(centroid_lat) AND NOT isnan(centroid_lon)
