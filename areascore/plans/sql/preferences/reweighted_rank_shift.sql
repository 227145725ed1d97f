-- uses: ranked_facts
SELECT suburb_id, suburb_name, composite AS composite_default, rank AS rank_default,
       (0.2 * coalesce(affordability_norm, 0) + 0.2 * coalesce(commute_norm, 0)
           + 0.5 * coalesce(lifestyle_norm, 0) + 0.2 * coalesce(growth_norm, 0)) / 1.1
           AS composite_lifestyle,
       rank() OVER (ORDER BY round(composite_lifestyle, 9) DESC) AS rank_lifestyle,
       rank_default - rank_lifestyle AS rank_gain
FROM ranked_facts
QUALIFY eligible
