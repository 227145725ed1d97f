-- uses: raw_pillars
WITH signals AS (
    SELECT replace(name, '_raw', '') AS pillar, x,
           quantile_cont(x, 0.01) OVER (PARTITION BY name) AS lo,
           quantile_cont(x, 0.99) OVER (PARTITION BY name) AS hi
    FROM raw_pillars UNPIVOT (x FOR name IN (COLUMNS('_raw$')))
)
SELECT pillar, count(x) AS n_values, avg(x) AS mean, stddev_pop(x) AS std_dev,
       min(lo) AS p01, min(hi) AS p99,
       count(*) FILTER (x < lo - 1e-9) AS n_below, count(*) FILTER (x > hi + 1e-9) AS n_above
FROM unnest(['affordability', 'commute', 'lifestyle', 'growth']) t(pillar)
LEFT JOIN signals USING (pillar)
GROUP BY pillar
