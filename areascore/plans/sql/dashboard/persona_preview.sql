-- uses: ranked_facts
SELECT row_number() OVER (ORDER BY rank, suburb_name, suburb_id, offences_12mo)::INT AS position,
       suburb_name, median_sale_price_12m, commute_minutes_cbd, crime_per_1000, price_5yr_cagr,
       composite
FROM ranked_facts
WHERE under_budget
QUALIFY position <= 10
