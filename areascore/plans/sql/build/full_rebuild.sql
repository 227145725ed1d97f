-- uses: area_dimension, sales_staging, census_staging, crime_rates, commute_proxy
-- uses: price_growth, fact_metrics
WITH contents(output_name, suburb_id, control) AS (
    SELECT 'dim_suburb', suburb_id, centroid_lat FROM area_dimension
    UNION ALL SELECT 'stg_vg_sales', suburb_id, price FROM sales_staging
    UNION ALL SELECT 'stg_census_g01', suburb_id, total_pop FROM census_staging WHERE in_g01
    UNION ALL SELECT 'stg_census_g02', suburb_id, median_hhd_inc_weekly
              FROM census_staging WHERE in_g02
    UNION ALL SELECT 'stg_crime', suburb_id, offences_12mo FROM crime_rates
    UNION ALL SELECT 'stg_commute', suburb_id, distance_km FROM commute_proxy
    UNION ALL SELECT 'stg_sales_agg', suburb_id, median_sale_price_12m FROM price_growth
    UNION ALL SELECT 'fact_suburb_metrics', suburb_id, lifestyle_norm FROM fact_metrics
    UNION ALL SELECT 'scores_csv', suburb_id, affordability_norm FROM fact_metrics
)
SELECT output_name, count(suburb_id) AS n_rows, count(DISTINCT suburb_id) AS n_suburbs,
       coalesce(sum(control), 0) AS control_total
FROM unnest(['dim_suburb', 'stg_vg_sales', 'stg_census_g01', 'stg_census_g02', 'stg_crime',
             'stg_commute', 'stg_sales_agg', 'fact_suburb_metrics', 'scores_csv']) t(output_name)
LEFT JOIN contents USING (output_name)
GROUP BY ALL
