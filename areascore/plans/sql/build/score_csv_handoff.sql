-- The export must give back exactly what went in.
-- uses: fact_metrics
SELECT * FROM fact_metrics
