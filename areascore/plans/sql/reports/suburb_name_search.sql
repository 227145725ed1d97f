-- Each value goes through text, so that its shortest decimal form is what gets rounded.
-- uses: area_dimension
SELECT suburb_id, suburb_name,
       round(centroid_lat::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS lat,
       round(centroid_lon::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS lon,
       round(area_sqkm::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS km2
FROM area_dimension
WHERE contains(suburb_name_norm, 'bay')
