-- uses: staged_sale_records
SELECT suburb_id, dwelling_type, count(*) AS n_sales, count(rate) AS n_sized,
       quantile_cont(rate, 0.25) AS p25_per_sqm, quantile_cont(rate, 0.5) AS median_per_sqm,
       quantile_cont(rate, 0.75) AS p75_per_sqm
FROM (SELECT *, if(isfinite(area) AND area > 0,
                   price / (area * CASE area_type WHEN 'M' THEN 1 WHEN 'H' THEN 10000 END),
                   NULL) AS rate
      FROM staged_sale_records WHERE sold >= DATE '2025-05-17')
GROUP BY ALL
