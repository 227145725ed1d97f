-- uses: fact_metrics
WITH means AS (
    SELECT suburb_name, avg(COLUMNS('_norm$')), avg(COLUMNS('^median_sale|^commute_minutes'))
    FROM fact_metrics
    WHERE median_sale_price_12m <= 1200000
    GROUP BY suburb_name
), scored AS (
    SELECT suburb_name,
           0.35 * affordability_norm + 0.20 * commute_norm + 0.25 * lifestyle_norm
               + 0.20 * growth_norm AS composite,
           * EXCLUDE (suburb_name)
    FROM means
)
SELECT rank() OVER (ORDER BY round(composite, 9) DESC) AS rank, *
FROM scored
WHERE composite IS NOT NULL
ORDER BY rank, suburb_name
LIMIT 20
