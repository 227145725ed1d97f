-- uses: named_boundaries
SELECT sal_code21 AS suburb_id, sal_name21 AS suburb_name, suburb_name_norm,
       centroid_lat, centroid_lon, if(isnan(areasqkm21), NULL, areasqkm21) AS area_sqkm
FROM named_boundaries
WHERE ste_code21 = '1'
  AND centroid_lat BETWEEN -34.20 AND -33.40 AND centroid_lon BETWEEN 150.50 AND 151.45
