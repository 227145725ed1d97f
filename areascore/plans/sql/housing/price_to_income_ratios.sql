-- uses: price_growth, census_staging
SELECT suburb_id, median_sale_price_12m,
       if(median_hhd_inc_weekly > 0, median_sale_price_12m / (52 * median_hhd_inc_weekly), NULL)
           AS price_to_income,
       if(median_rent_weekly > 0, 52 * median_rent_weekly / median_sale_price_12m, NULL)
           AS rent_yield,
       if(price_to_income IS NULL, NULL,
          rank() OVER (ORDER BY round(price_to_income, 9) NULLS LAST)) AS income_rank
FROM price_growth LEFT JOIN census_staging USING (suburb_id)
