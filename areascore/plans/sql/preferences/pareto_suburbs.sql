-- uses: ranked_facts
WITH points AS (
    SELECT *, round(coalesce(affordability_norm, 0), 9) AS a,
           round(coalesce(commute_norm, 0), 9) AS c, round(coalesce(lifestyle_norm, 0), 9) AS l,
           round(coalesce(growth_norm, 0), 9) AS g
    FROM ranked_facts WHERE eligible
)
SELECT suburb_id, suburb_name, COLUMNS('_norm$'), median_sale_price_12m
FROM points p
WHERE NOT EXISTS (SELECT 1 FROM points o
                  WHERE o.a >= p.a AND o.c >= p.c AND o.l >= p.l AND o.g >= p.g
                    AND (o.a > p.a OR o.c > p.c OR o.l > p.l OR o.g > p.g))
