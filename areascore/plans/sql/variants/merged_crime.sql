-- Crime rates with all spellings of a name added up.
-- uses: area_dimension, crime_records
SELECT suburb_id, offences_12mo, NULL AS total_pop, NULL AS crime_per_1000
FROM area_dimension
LEFT JOIN (SELECT name_key, sum(offences) AS offences_12mo FROM crime_records GROUP BY ALL)
    ON name_key = suburb_name_norm
