-- uses: ranked_shortlist
SELECT position, rank, suburb_name, printf('%.1f', composite) AS score,
       printf('%.1f', affordability_norm) AS affordability, printf('%.1f', commute_norm) AS commute,
       printf('%.1f', lifestyle_norm) AS lifestyle, printf('%.1f', growth_norm) AS growth,
       format('${:,}', round_even(median_sale_price_12m, 0)::BIGINT) AS median_price,
       printf('%.0f min', commute_minutes_cbd) AS travel_time,
       printf('%.1f', crime_per_1000) AS crime_per_1000,
       replace(printf('%.1f%%', price_5yr_cagr * 100), '-0.0%', '0.0%') AS yearly_growth
FROM ranked_shortlist
