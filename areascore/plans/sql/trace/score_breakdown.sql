-- uses: ranked_facts
SELECT suburb_id, suburb_name, 0.35 * coalesce(affordability_norm, 0) AS affordability_points,
       0.20 * coalesce(commute_norm, 0) AS commute_points,
       0.25 * coalesce(lifestyle_norm, 0) AS lifestyle_points,
       0.20 * coalesce(growth_norm, 0) AS growth_points, composite
FROM ranked_facts
