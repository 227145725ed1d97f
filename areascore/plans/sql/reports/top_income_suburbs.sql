-- uses: census_staging
SELECT row_number() OVER (ORDER BY median_hhd_inc_weekly DESC NULLS LAST, suburb_name, suburb_id)
           ::INT AS position,
       suburb_id, suburb_name, total_pop, median_hhd_inc_weekly AS hhd_inc_wk,
       median_rent_weekly AS rent_wk, median_age
FROM census_staging
WHERE total_pop > 1000
QUALIFY position <= 5
