-- uses: ranked_facts
WITH places AS (
    SELECT [a, c, l] AS weighting, suburb_id, suburb_name,
           (a * coalesce(affordability_norm, 0) + c * coalesce(commute_norm, 0)
               + l * coalesce(lifestyle_norm, 0) + (20 - a - c - l) * coalesce(growth_norm, 0)) / 20
               AS score,
           row_number() OVER (PARTITION BY a, c, l
                              ORDER BY round(score, 9) DESC, suburb_name, suburb_id) AS position
    FROM ranked_facts, range(21) t(a), range(21) u(c), range(21) v(l)
    WHERE eligible AND a + c + l <= 20
    QUALIFY position <= 5
)
SELECT suburb_id, suburb_name, count(DISTINCT weighting)::INT AS n_top5,
       count(*) FILTER (position = 1)::INT AS n_first, min(position)::INT AS best_position,
       n_top5 / 1771 AS top5_share
FROM places
GROUP BY suburb_id, suburb_name
