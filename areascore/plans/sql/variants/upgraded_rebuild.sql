-- uses: metro_suburbs, current_crime
-- variant: prices = dwelling_type_affordability(area_dimension=metro_suburbs)
-- variant: journeys = timetable_commute(area_dimension=metro_suburbs)
-- variant: living = lifestyle_with_tenure(area_dimension=metro_suburbs, crime_rates=current_crime)
WITH commutes AS (
    SELECT suburb_id, min(commute_minutes) AS minutes,
           quantile_cont(-minutes, [0.01, 0.99]) OVER () AS c
    FROM journeys GROUP BY suburb_id
), scored AS (
    SELECT suburb_id, dwelling_type, suburb_name, median_sale_price_12m, minutes AS commute_minutes,
           current_pop, affordability_norm,
           CASE WHEN c[1] = c[2] THEN 50 WHEN -minutes < c[1] THEN 0 WHEN -minutes > c[2] THEN 100
                ELSE 100 * (-minutes - c[1]) / (c[2] - c[1]) END AS commute_norm,
           lifestyle_norm,
           CASE WHEN g[1] = g[2] THEN 50 WHEN x < g[1] THEN 0 WHEN x > g[2] THEN 100
                ELSE 100 * (x - g[1]) / (g[2] - g[1]) END AS growth_norm
    FROM (SELECT *, price_5yr_cagr AS x,
                 quantile_cont(x, [0.01, 0.99]) OVER (PARTITION BY dwelling_type) AS g FROM prices)
    JOIN metro_suburbs USING (suburb_id) JOIN current_crime USING (suburb_id)
    JOIN commutes USING (suburb_id) JOIN living USING (suburb_id)
)
SELECT *,
       0.35 * coalesce(affordability_norm, 0) + 0.20 * coalesce(commute_norm, 0)
           + 0.25 * coalesce(lifestyle_norm, 0) + 0.20 * coalesce(growth_norm, 0) AS composite,
       rank() OVER (PARTITION BY dwelling_type ORDER BY round(composite, 9) DESC) AS rank,
       coalesce(median_sale_price_12m <= 1200000 AND round(current_pop, 6) >= 500, false) AS eligible
FROM scored
