-- The crime rate rows with both z-scores and their mean.
-- uses: crime_rates, census_staging
SELECT c.*,
       if(min(crime_per_1000) OVER () < max(crime_per_1000) OVER (),
          (avg(crime_per_1000) OVER () - crime_per_1000) / stddev_pop(crime_per_1000) OVER (),
          0) AS low_crime_z,
       if(min(income) OVER () < max(income) OVER (),
          (income - avg(income) OVER ()) / stddev_pop(income) OVER (),
          0) AS income_z,
       list_avg([low_crime_z, income_z]) AS lifestyle_raw
FROM crime_rates c
LEFT JOIN (SELECT suburb_id, median_hhd_inc_weekly AS income FROM census_staging) USING (suburb_id)
