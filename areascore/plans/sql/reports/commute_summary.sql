-- uses: commute_proxy
SELECT round(quantiles[1], 1) AS min_minutes, round(quantiles[2], 1) AS median_minutes,
       round(quantiles[3], 1) AS max_minutes
FROM (SELECT quantile_cont(commute_minutes_cbd, [0, 0.5, 1]) AS quantiles FROM commute_proxy)
