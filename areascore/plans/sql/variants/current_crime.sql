-- variant: r = crime_rates_current_population(area_dimension=metro_suburbs, crime_rates=merged_crime)
SELECT suburb_id, current_pop, current_per_1000 AS crime_per_1000 FROM r
