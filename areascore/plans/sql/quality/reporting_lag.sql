-- uses: parsed_sales
SELECT date_trunc('month', sold)::DATE AS contract_month, count(*) AS n_rows,
       count(*) FILTER (days < 0) AS n_negative, count(*) FILTER (days > 90) AS n_over_90,
       quantile_cont(days, 0.5) FILTER (days >= 0) AS median_lag_days,
       quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_lag_days
FROM (SELECT sold, download_date_time::DATE - sold AS days FROM parsed_sales WHERE is_valid)
GROUP BY ALL
