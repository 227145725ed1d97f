-- uses: crime_rates
WITH portions AS (
    SELECT sal_code_2021 AS suburb_id, greatest(persons, 0) AS residents,
           erp_2025::DOUBLE * residents
               / nullif(sum(residents) OVER (PARTITION BY sa2_code_2021), 0) AS portion
    FROM mesh_blocks LEFT JOIN regional_population USING (sa2_code_2021)
)
SELECT suburb_id, offences_12mo, total_pop, crime_per_1000, current_pop,
       if(round(current_pop, 6) >= 500, offences_12mo / current_pop * 1000, NULL)
           AS current_per_1000
FROM crime_rates
LEFT JOIN (SELECT suburb_id, sum(portion) AS current_pop FROM portions GROUP BY ALL)
    USING (suburb_id)
