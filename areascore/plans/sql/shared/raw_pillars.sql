-- The star join with the four raw signals.
-- uses: lifestyle_rows, area_dimension, census_staging, price_growth, commute_proxy
SELECT suburb_id, d.suburb_name, d.centroid_lat, d.centroid_lon, area_sqkm,
       c.total_pop, median_hhd_inc_weekly, median_rent_weekly, median_age,
       median_sale_price_12m, n_sales_12m, price_5yr_cagr,
       offences_12mo, crime_per_1000, distance_km, commute_minutes_cbd,
       (1200000 - median_sale_price_12m) / median_sale_price_12m AS affordability_raw,
       -commute_minutes_cbd AS commute_raw, price_5yr_cagr AS growth_raw, lifestyle_raw
FROM lifestyle_rows
JOIN area_dimension d USING (suburb_id)
JOIN commute_proxy USING (suburb_id)
LEFT JOIN census_staging c USING (suburb_id)
LEFT JOIN price_growth USING (suburb_id)
