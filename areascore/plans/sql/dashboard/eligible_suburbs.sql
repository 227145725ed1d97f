-- uses: fact_metrics
SELECT * FROM fact_metrics WHERE median_sale_price_12m <= 1200000 AND total_pop >= 500
