-- uses: fact_metrics
-- variant: earlier = fact_metrics(staged_sale_records=earlier_sales)
SELECT as_of, output_name, suburb_id, suburb_name, median_sale_price_12m, n_sales_12m,
       affordability_norm, commute_norm, lifestyle_norm, growth_norm
FROM (SELECT DATE '2025-05-17' AS as_of, * FROM earlier
      UNION ALL SELECT DATE '2026-05-17', * FROM fact_metrics),
     unnest(['fact_suburb_metrics', 'scores_csv']) t(output_name)
