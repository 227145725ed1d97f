-- uses: area_dimension, crime_records, census_staging
SELECT suburb_id, d.suburb_name, offences_12mo, total_pop,
       if(total_pop >= 500, offences_12mo / total_pop * 1000, NULL) AS crime_per_1000
FROM area_dimension d
LEFT JOIN (SELECT suburb, name_key, sum(offences)::BIGINT AS offences_12mo
           FROM crime_records GROUP BY ALL) ON name_key = suburb_name_norm
LEFT JOIN census_staging USING (suburb_id)
