-- uses: fact_metrics
WITH ranked AS (
    SELECT *,
           (w_aff * coalesce(affordability_norm, 0) + w_com * coalesce(commute_norm, 0)
               + w_lif * coalesce(lifestyle_norm, 0) + w_gro * coalesce(growth_norm, 0))
               / greatest(w_aff + w_com + w_lif + w_gro, 1e-6) AS composite,
           rank() OVER (PARTITION BY profile_id ORDER BY round(composite, 9) DESC) AS rank
    FROM fact_metrics, buyer_profiles
)
SELECT profile_id,
       row_number() OVER (PARTITION BY profile_id
                          ORDER BY rank, suburb_name, suburb_id, offences_12mo)::INT AS position,
       rank, suburb_id, suburb_name, composite, median_sale_price_12m
FROM ranked
WHERE total_pop >= min_pop AND (NOT under_budget_only OR median_sale_price_12m <= budget)
QUALIFY position <= 20
