-- uses: ranked_facts
SELECT suburb_id, suburb_name, centroid_lat, centroid_lon, composite, rank,
       printf('%.1f', composite) AS score_label,
       format('${:,}', round_even(median_sale_price_12m, 0)::BIGINT) AS price_label,
       printf('%.1f', commute_minutes_cbd) AS commute_label,
       printf('%.1f', crime_per_1000) AS crime_label,
       replace(printf('%.1f%%', price_5yr_cagr * 100), '-0.0%', '0.0%') AS growth_label
FROM ranked_facts
WHERE eligible
