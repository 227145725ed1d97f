-- uses: fact_metrics
SELECT *, 0.35 * affordability_norm + 0.20 * commute_norm + 0.25 * lifestyle_norm
              + 0.20 * growth_norm AS composite
FROM (SELECT suburb_name, count(*) AS n_rows, avg(COLUMNS('^centroid_|_norm$'))
      FROM fact_metrics GROUP BY suburb_name)
