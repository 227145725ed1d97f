-- Each priced suburb with its rows in the staged sales and in the facts.
-- uses: price_growth, staged_sale_records, fact_metrics
SELECT p.*, n_staged, n_fact_rows, affordability_norm, growth_norm
FROM price_growth p
JOIN (SELECT suburb_id, count(*) AS n_staged FROM staged_sale_records GROUP BY ALL) USING (suburb_id)
JOIN (SELECT suburb_id, count(*) AS n_fact_rows, affordability_norm, growth_norm
      FROM fact_metrics GROUP BY ALL) USING (suburb_id)
