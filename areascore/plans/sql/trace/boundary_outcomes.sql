-- uses: named_boundaries, area_dimension
SELECT sal_code21 AS suburb_id, sal_name21 AS suburb_name,
       nullif(centroid_lat, 'NaN') AS centroid_lat, nullif(centroid_lon, 'NaN') AS centroid_lon,
       CASE WHEN isnan(centroid_lat + centroid_lon) IS NOT false THEN 'no_shape'
            WHEN ste_code21 <> '1' THEN 'other_state'
            WHEN sal_code21 NOT IN (SELECT suburb_id FROM area_dimension) THEN 'outside_box'
            ELSE 'in_scope' END AS outcome
FROM named_boundaries
