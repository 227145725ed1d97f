-- The fact rows as the default buyer sees them.
-- uses: fact_metrics
SELECT *,
       0.35 * coalesce(affordability_norm, 0) + 0.20 * coalesce(commute_norm, 0)
           + 0.25 * coalesce(lifestyle_norm, 0) + 0.20 * coalesce(growth_norm, 0) AS composite,
       rank() OVER (ORDER BY round(composite, 9) DESC) AS rank,
       median_sale_price_12m <= 1200000 AS under_budget,
       coalesce(under_budget AND total_pop >= 500, false) AS eligible
FROM fact_metrics
