-- uses: raw_pillars
WITH bounded AS (
    -- Per pillar: the raw value, then its lower and upper bound.
    SELECT *,
           [list_prepend(affordability_raw, quantile_cont(affordability_raw, [0.01, 0.99]) OVER ()),
            list_prepend(commute_raw, quantile_cont(commute_raw, [0.01, 0.99]) OVER ()),
            list_prepend(lifestyle_raw, quantile_cont(lifestyle_raw, [0.01, 0.99]) OVER ()),
            list_prepend(growth_raw, quantile_cont(growth_raw, [0.01, 0.99]) OVER ())] AS pillars
    FROM raw_pillars
), scored AS (
    SELECT * EXCLUDE (pillars),
           [CASE WHEN p[2] = p[3] THEN 50 WHEN p[1] < p[2] THEN 0 WHEN p[1] > p[3] THEN 100
                 ELSE 100 * (p[1] - p[2]) / (p[3] - p[2]) END FOR p IN pillars] AS scores
    FROM bounded
)
SELECT * EXCLUDE (scores), scores[1] AS affordability_norm, scores[2] AS commute_norm,
       scores[3] AS lifestyle_norm, scores[4] AS growth_norm
FROM scored
WHERE median_sale_price_12m IS NOT NULL
