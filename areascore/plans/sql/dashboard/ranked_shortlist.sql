-- uses: ranked_facts
SELECT row_number() OVER (ORDER BY rank, suburb_name, suburb_id, offences_12mo)::INT AS position,
       rank, suburb_id, suburb_name, composite,
       affordability_norm, commute_norm, lifestyle_norm, growth_norm,
       median_sale_price_12m, commute_minutes_cbd, crime_per_1000, price_5yr_cagr
FROM ranked_facts
WHERE eligible
QUALIFY position <= 20
