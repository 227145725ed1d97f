-- uses: area_dimension
WITH blocks AS (
    SELECT sal_code_2021 AS suburb_id, gccsa_code_2021 AS gccsa_code, lga_code_2021 AS lga_code,
           if(area_albers_sqkm > 0 AND NOT isnan(area_albers_sqkm), area_albers_sqkm, 0) AS land
    FROM mesh_blocks
), regions AS (
    SELECT suburb_id, gccsa_code FROM blocks GROUP BY suburb_id, gccsa_code
    QUALIFY rank() OVER (PARTITION BY suburb_id ORDER BY round(sum(land), 6) DESC, gccsa_code) = 1
), councils AS (
    SELECT suburb_id, lga_code FROM blocks WHERE lga_code IS NOT NULL GROUP BY suburb_id, lga_code
    QUALIFY rank() OVER (PARTITION BY suburb_id ORDER BY round(sum(land), 6) DESC, lga_code) = 1
)
SELECT suburb_id, coalesce(n, 0) AS n_blocks, gccsa_code, lga_code,
       if(suburb_id IN (SELECT suburb_id FROM area_dimension),
          if(gccsa_code = '1GMET', 'both', 'box_only'),
          if(gccsa_code = '1GMET', 'region_only', 'neither')) AS verdict
FROM (SELECT sal_code21 AS suburb_id FROM suburb_boundaries)
LEFT JOIN (SELECT suburb_id, count(*) AS n FROM blocks GROUP BY ALL) USING (suburb_id)
LEFT JOIN regions USING (suburb_id)
LEFT JOIN councils USING (suburb_id)
